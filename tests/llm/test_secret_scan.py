import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from faultdesk.llm import queries
from faultdesk.llm.secret_scan import (
    CHARACTER_CLASSES,
    AllowList,
    find_secrets,
    max_window_entropy,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    prose,
    requires_python_workers,
)

# All keys and passwords in this file are fake test data.
MIXED_CASE_KEY = "q8Zr4XvB1nLk7TmW0yHc5JdP9sGf2UaE"
UPPER_HEX_KEY = "9F3A61C7E05B84D2A7C19E6F30B5D842"

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_expected_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def collect_detected_secrets(spark, texts, **options):
    rows = collect_sorted_by_id(find_secrets(documents(spark, texts), **options))
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    ]


def test_known_patterns_match_reference_regex_search(spark, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "🙂",
        "\n",
        "AKIA",
        "Q7" * 4,
        "a1" * 6,
        "short",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=150)) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token:token:abcdefg",
        f"é {prose(1, 60)} secret = hunter22 " * 3000,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    result_df = queries.secret_spans(spark, str(tmp_path))
    total_counts = Counter()
    for row, text in zip(collect_sorted_by_id(result_df), texts, strict=True):
        expected_spans = find_expected_spans(text)
        kind_counts = Counter(span.partition(":")[0] for span in expected_spans)
        assert row[1:4] == tuple(kind_counts[kind] for kind in SECRET_PATTERNS)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(SECRET_PATTERNS))
        ] == expected_spans
        total_counts += kind_counts
    assert set(total_counts) == set(SECRET_PATTERNS)
    assert not requires_python_workers(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "kind", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_sliding_window_entropy_matches_brute_force(spark, kind):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(1)
    texts = ["".join(rng.choices(kind.alphabet[: 1 + n], k=20 + n)) for n in range(70)]
    entropy_df = documents(spark, texts).withColumn(
        "peak", max_window_entropy(F.col("text"), kind)
    )
    for max_entropy, text in zip(
        collect_sorted_by_id(entropy_df, "peak"), texts, strict=True
    ):
        windows = [
            text[n : n + kind.window] for n in range(len(text) - kind.window + 1)
        ]
        assert max_entropy == pytest.approx(
            max(map(entropy, windows), default=None), abs=1e-5
        )


def test_detects_high_entropy_keys_unless_covered_by_another_finding(spark):
    padded_key = "z" * 40 + MIXED_CASE_KEY + "z" * 40
    texts = [
        f"🙂 Bearer {MIXED_CASE_KEY}.",
        f"key_{UPPER_HEX_KEY}!",
        padded_key,
        f"token={MIXED_CASE_KEY}",
        prose(1, 500),
    ]
    assert collect_detected_secrets(spark, texts) == [
        [("entropy_base64", MIXED_CASE_KEY)],
        [("entropy_base64", f"key_{UPPER_HEX_KEY}")],
        [("entropy_base64", padded_key)],
        [("assign", f"token={MIXED_CASE_KEY}")],
        [],
    ]
    assert collect_detected_secrets(spark, [UPPER_HEX_KEY]) == [
        [("entropy_hex", UPPER_HEX_KEY)]
    ]


def test_allow_list_suppresses_false_positives_but_not_known_patterns(spark):
    false_positives = [
        f"SHA-256: {UPPER_HEX_KEY}",
        f"data:image/png;base64,{MIXED_CASE_KEY}",
        f"{MIXED_CASE_KEY}EXAMPLE",
        "TheQuickBrownFoxJumpsOverALazyDog",
        "blog/2019/quick-brown-fox-jumps-over",
    ]
    assert collect_detected_secrets(
        spark, [*false_positives, "password: changeme"]
    ) == [[]] * 5 + [[("assign", "password: changeme")]]
    assert all(
        collect_detected_secrets(spark, false_positives, allowed=AllowList((), ()))
    )
