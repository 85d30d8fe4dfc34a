"""Small test corpora and related helpers. All text is synthetic."""

import random

import duckdb

from faultdesk.llm.queries import read_reference_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "Two Words",
    "It's 12345 o'clock, isn't it?!  They'LL\x0bsee\x0c...",
    "ΟΔΟΣ İstanbul Straße e\N{COMBINING ACUTE ACCENT} ǅ ﬁ",
    "no\xa0break\x1cfile\x85next\N{LINE SEPARATOR}line\x00null",
    "\N{ZERO WIDTH NO-BREAK SPACE}漢字とカナ 🙂👍🏽 𝒜 ½",
    "same text",
    "same text",
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]
_VOCABULARY = [
    "".join(random.Random(n).choices(_SYLLABLES, k=1 + n % 3)) for n in range(3000)
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(2, len(_VOCABULARY) + 2)]


def words(seed, count):
    """Sample ``count`` synthetic words from a Zipf distribution."""
    return random.Random(seed).choices(_VOCABULARY, _ZIPF_WEIGHTS, k=count)


def prose(seed, count):
    """Generate a text of ``count`` synthetic words, split into twelve-word sentences."""
    sampled_words = words(seed, count)
    return " ".join(
        " ".join(sampled_words[n : n + 12]).capitalize() + "."
        for n in range(0, count, 12)
    )


def documents(spark, texts, ids=None):
    """Create a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    rows = list(zip(ids or range(len(texts)), texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def collect_sorted_by_id(df, column=None):
    """Collect the rows, or the values of a single column, sorted by ``doc_id``."""
    sorted_rows = sorted(df.collect(), key=lambda row: row.doc_id)
    return [row[column] for row in sorted_rows] if column else sorted_rows


def run_reference_sql(name, docs):
    """Run the named reference query on the documents in DuckDB and return the sorted rows."""
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    return sorted(connection.sql(read_reference_sql(name)).fetchall())


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def requires_python_workers(df):
    """Return whether the physical plan needs Python workers on the executors."""
    return any(node in get_physical_plan(df) for node in ("Python", "Arrow", "Pandas"))
