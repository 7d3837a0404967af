"""Tests that secret scanning detects credentials without false positives. All keys and passwords here are fake."""

from hashlib import sha1

import pytest

from tests.llm.brute_force import make_documents_df
from tests.support import collect_sorted_rows
from tiffin.llm.secret_scan import fit_secret_forest, list_candidates, scan_secrets

HEX = sha1(b"made up").hexdigest()
ENCRYPTED_KEY_BODY = (
    f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{HEX[:32]}\n\nMIIq{HEX}"
)
ARMOURED_KEY_BODY = f"Comment: made-up\n\nlQOY{HEX}\n=Zk81"
SECRETS = [
    ('to token = "{}" and', HEX),
    ("é🙂 note: password={} next", HEX[:18]),
    ("the key {}, then", "AKIA" + "Q7TZ3MWK5RJD2XNB"),
    ("mysql://root:{}@db.example.com/x", "r7Gq2zPw"),
    ("Authorization: Bearer {}", "Zk81LmQp0aXv7TtR4yHc92Bn"),
    (
        "key file\n{}\nend",
        f"-----BEGIN RSA PRIVATE KEY-----\nMIIq{HEX}\n-----END RSA PRIVATE KEY-----",
    ),
    (
        "{}\n",
        f"-----BEGIN RSA PRIVATE KEY-----\n{ENCRYPTED_KEY_BODY}\n-----END RSA PRIVATE KEY-----",
    ),
    (
        "mail\n{} ok",
        f"-----BEGIN PGP PRIVATE KEY BLOCK-----\n{ARMOURED_KEY_BODY}\n-----END PGP PRIVATE KEY BLOCK-----",
    ),
    ('password = "{}"', "r7Gq2z&Pw(4k;Tn"),
    ("the password is {}.", "r7Gq2zPw"),
    ('note: Password \t IS  "{}" now', "r7Gq2z&Pw"),
    ("password:\t{}", "r7Gq2zPw"),
    ("password:  {}", "r7Gq2zPw"),
    (f"password{' ' * 70}={' ' * 5000}'{{}}'", "r7Gq2zPw"),
    ("Authorization: Bearer {}", "r7Gq2zPw"),
]
NON_SECRETS = [
    f"commit {HEX} fixes it",
    f"sha1: {HEX}",
    'api_key = "your_api_key_here"',
    "password: required",
    'password = "${DB_PASSWORD}"',
    '<a href="https://example.com/a?b=1&c=2" style="margin:0;padding:4px">',
    "Here is the secret: patience wins",
    "Here is the secret:  patience wins",
    "The password is incorrect.",
    "The key is consistency, and the token is refreshed daily",
    "This release is r7Gq2zPw.",
    "card 4055105915866795 and +1 (208) 555-1177 at 20.118.157.107",
    "write to jo.81@mail7.example.com or see https://example.com/docs/2024/release-notes",
    "Donaudampfschifffahrtsgesellschaft: wunderbar",
]


def test_forest_learns_path_features_from_labelled_findings(spark):
    input_df = make_documents_df(
        spark, [(n, f"token={sha1(bytes(n)).hexdigest()}") for n in range(80)]
    ).drop("source")
    input_df = input_df.selectExpr(
        "*", "if(doc_id % 2 = 0, 'tests/keys.py', 'app/keys.py') as source"
    )
    forest = fit_secret_forest(
        list_candidates(input_df).selectExpr("*", "doc_id % 2 = 1 as is_secret")
    )
    assert collect_sorted_rows(
        scan_secrets(input_df, forest).filter("size(secrets) > 0"), "doc_id"
    ) == [(n,) for n in range(1, 80, 2)]
