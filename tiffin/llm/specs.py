"""DuckDB reference queries for the corpus jobs that can be expressed in SQL. Tests compare job output against them."""

BENCHMARK_OVERLAP_SQL = r"""
with texts as (
    select doc_id, null as item_id, text, true as is_document from documents
    union all select null, item_id, text, false from benchmark
), worded as (
    select *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from texts
), windows as (
    select item_id, least(len(words), 10) as width,
        unnest([array_to_string(words[i:i + 9], ' ') for i in range(1, greatest(len(words) - 8, 2))]) as phrase
    from worded where not is_document and len(words) > 0
), runs as (
    select doc_id, unnest(range(1, len(words) - width + 2)) as start,
        unnest([array_to_string(words[i:i + width - 1], ' ') for i in range(1, len(words) - width + 2)]) as phrase
    from worded, (select distinct width from windows) where is_document
), hits as (
    select doc_id, count(distinct place) as n_hit, count(distinct item_id) as n_items,
        string_agg(distinct item_id, ',' order by item_id) as items
    from (select doc_id, item_id::varchar as item_id, unnest(range(start, start + width)) as place
          from runs join windows using (phrase))
    group by doc_id
)
select doc_id, len(words)::bigint as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(items, '')) as items_sha256, hits.doc_id is not null as contaminated
from worded left join hits using (doc_id) where is_document
"""
