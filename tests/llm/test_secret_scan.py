"""Test the trigram secret scan against plain regex matching. All keys, tokens and passwords are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from beamledger.llm import queries
from beamledger.llm.secret_scan import (
    DEFAULT_RULES,
    Rule,
    find_candidate_texts,
    find_secrets,
    redact_secrets,
    build_trigram_postings,
)
from beamledger.llm.trigram_queries import build_trigram_query
from tests.llm.brute_force import find_base_secrets
from tests.llm.prose import collect_sorted_tuples

TEXT_FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "APIKEY",
    "secret",
    "toKen",
    "=",
    ": ",
    " = ",
    '"',
    "'",
    " ",
    "\n",
    "İ😀",
]
TEXT_FRAGMENTS += [
    "AKIA",
    "akia",
    "ABCDEF",
    "0123456789",
    "abcdef0123456789",
    "x",
    "." * 120,
]
PATTERNS = [rule.pattern for rule in DEFAULT_RULES if "(?<" not in rule.pattern]
PATTERNS += [
    "ab(cd|e)?fg",
    "(abc)*def+g{2,}h",
    "a[b-d]{3}e|xyz",
    "[^a]bcd.e",
    "(?i)é(abc|ab)c",
    "(ab){4}",
    "a{0}bcd",
]


def holds(query, trigrams):
    term_matches = (
        term in trigrams if isinstance(term, str) else holds(term, trigrams)
        for term in query.terms
    )
    return all(term_matches) if query.every else any(term_matches)


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(deadline=None, database=None, max_examples=25)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    greedy_regex = re.compile(pattern.replace("*+", "*"), re.ASCII)
    text = data.draw(
        st.from_regex(greedy_regex, alphabet=st.characters(max_codepoint=255))
    ).lower()
    assert holds(
        build_trigram_query(pattern), {text[i : i + 3] for i in range(len(text))}
    )


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z0-9]+", {"aki", "kia"}),
        ("api_?key", {"api", "pik", "ike", "key", "pi_", "i_k", "_ke"}),
        *[
            (pattern, set())
            for pattern in (
                "[0-9a-f]{32,}",
                "abc|d",
                r"abc\p{L}",
                "abc[a-z&&[^x]]",
                "(abc)?",
            )
        ],
    ],
)
def test_extracts_required_trigrams(pattern, trigrams):
    assert build_trigram_query(pattern).trigrams == trigrams


def test_query_matches_brute_force(documents, compiled, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(1_500)
    ]
    texts += [
        None,
        "",
        "token=secret: abcdefghij",
        *("é" * 120 + "." * n + "AKIA0123456789AB" for n in range(10, 20)),
    ]
    texts += ["é token=abcdefgh " * 20_000, "word " * 300_000 + "passwd:12345678"]
    documents(enumerate(texts)).withColumn("secrets", lit(1)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, text in enumerate(texts):
        spans = find_base_secrets(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result_df = queries.document_secrets(compiled, tmp_path)
    assert result_df.columns == [
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ]
    assert all(sum(row[column] > 0 for row in expected) > 20 for column in (1, 2, 3))
    assert collect_sorted_tuples(result_df) == expected


def test_extended_rules_with_persisted_index(documents, spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "Zz" * 18,
        "slack": "xoxb-made-up-for-the-test",
        "stripe": "sk_live_" + "Zz" * 8,
        "google": "AIza" + "Z" * 35,
        "jwt": "eyJmadeupmadeup.eyJmadeupmadeup.sig",
        "url_login": "://nobody:madeup@",
    }
    docs_df = documents(
        enumerate(
            [*(f"é {secret} ." for secret in secrets.values()), "aki kia", "clean"]
        )
    )
    build_trigram_postings(docs_df).distinct().write.parquet(f"{tmp_path}/index")
    postings_df = spark.read.parquet(f"{tmp_path}/index")
    result_df = find_secrets(docs_df, postings=postings_df).select(
        "doc_id", "kind", "start", "end"
    )
    assert collect_sorted_tuples(result_df) == [
        (doc_id, kind, 2, 2 + len(secrets[kind])) for doc_id, kind in enumerate(secrets)
    ]
    assert [
        row.text_key.doc_id
        for row in find_candidate_texts(
            postings_df, {0: build_trigram_query("AKIA")}
        ).collect()
    ] == [7]
    assert (
        find_secrets(
            docs_df,
            [Rule("indexed", "clean"), Rule("scanned", "cl.an")],
            postings_df.limit(0),
        ).count()
        == 1
    )


def test_private_keys_are_fully_redacted(documents):
    begin = "-----BEGIN RSA PRIVATE KEY-----"
    end = "-----END RSA PRIVATE KEY-----"
    body = "bWFkZS/1cCBr" * 5
    keys = [
        f"{begin}\\n{body}\\n{body}\\n{end}",
        f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n{body}\n{end}",
        f"{begin}\r\nProc-Type: 4,ENCRYPTED\r\n\r\n{body}\r\n{body}\r\ncA==",
        f"{begin}\\n{body.replace('/', chr(92) + '/')}\\nZXk",
        f"{begin}\n{body * 20_000}",
        begin,
    ]
    texts = [
        *(f"see {key}\nAnd prose goes on." for key in keys),
        f"{begin} and so on, " * 20_000,
    ]
    expected = [
        *["see [REDACTED]\nAnd prose goes on."] * len(keys),
        "[REDACTED] and so on, " * 20_000,
    ]
    assert collect_sorted_tuples(
        redact_secrets(documents(enumerate(texts))).select("doc_id", "text")
    ) == list(enumerate(expected))


@pytest.mark.parametrize("session", ["spark", "tight"])
def test_redaction_handles_edge_case_rows(request, documents, session, capsys):
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, f'é token = "{"ab" * 20}" ü', 'é [REDACTED]" ü'),
        (3, "clean", "clean"),
        *[(4, "AKIA0123456789XY" + "f" * 32, "[REDACTED]")] * 2,
        (None, "secret:12345678 😀 passwd=12345678", "[REDACTED] 😀 [REDACTED]"),
    ]
    conflicting_columns = dict.fromkeys(("text_key", "rules", "secrets", "_"), lit(0))
    docs_df = documents(
        [case[:2] for case in cases], request.getfixturevalue(session)
    ).withColumns(conflicting_columns)
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(
        redacted_df.drop(*conflicting_columns)
    ) == collect_sorted_tuples(documents([case[::2] for case in cases]))
    redacted_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert redact_secrets(docs_df.limit(0)).collect() == []
