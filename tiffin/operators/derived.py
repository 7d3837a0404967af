"""Tables that operators derive from the stored ones, and that a caller may compute once ahead of many uses."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from tiffin.model import Tables
from tiffin.session import map_concurrently
from tiffin.sources.scratch import materialize

Derivation = Callable[[Tables], DataFrame]


def derived(derive: Derivation) -> Derivation:
    """Let `derive` return the entry of its own name, if `precompute` has put one among the tables."""

    @wraps(derive)
    def get(tables: Tables) -> DataFrame:
        return tables[derive.__name__] if derive.__name__ in tables else derive(tables)

    return get


def precompute(tables: Tables, *derivations: Derivation) -> dict[str, DataFrame]:
    """Materialize, side by side, those derived tables that `tables` does not hold yet."""
    missing = {
        derive.__name__: derive
        for derive in derivations
        if derive.__name__ not in tables
    }
    return map_concurrently(
        lambda name: materialize(missing[name](tables), name), missing
    )


def with_precomputed(tables: Tables, *derivations: Derivation) -> Tables:
    return ChainMap(precompute(tables, *derivations), tables)
