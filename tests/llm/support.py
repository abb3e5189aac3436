"""Helpers for building small test corpora. All words, names and numbers are synthetic."""

import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from feira.operators.frames import create_small_dataframe

SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru", "ne", "sho", "ya"],
    "bb": ["sch", "ung", "ä", "ber", "tz", "ein", "pf"],
    "cc": ["жа", "ло", "ви", "ре", "ны", "ст", "ко"],
}

# Null, empty, whitespace-only, letter-free, non-BMP, control-character and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?! 12 --",
    "😀 é É",
    "a\0b \0",
    "x" * 300_000,
    "on and " * 60_000,
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score key computed facts text_key spans kept items Lang_Pred n_tokens bucket shard threshold "
    "first row document label copy _salt count"
).split()


def make_words(seed, count, language="aa"):
    """Generate ``count`` random words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def make_text(seed, count, language="aa"):
    return " ".join(make_words(seed, count, language))


def table(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame with the rows spread across several partitions."""
    return create_small_dataframe(spark, rows, schema).repartition(3)


def make_documents(spark, texts):
    return table(spark, enumerate(texts))


def with_conflicting_columns(df):
    return df.withColumns({name: lit("own") for name in CONFLICTING_COLUMNS})


def assert_input_columns_preserved(rows, overwritten):
    preserved = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in overwritten
    ]
    assert all(row[name] == "own" for row in rows for name in preserved)


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def read(directory, name):
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def assert_gradients(weights, loss_fn, gradients):
    """Check the largest and a few random gradients of each weight against finite differences."""
    rng = np.random.default_rng(0)
    for name, gradient in gradients.items():
        flat_weights = weights[name].reshape(-1)
        flat_grad = gradient.reshape(-1)
        for i in [
            np.abs(flat_grad).argmax(),
            *rng.choice(np.flatnonzero(flat_grad), 8),
        ]:
            flat_weights[i] += 1e-6
            loss_plus = loss_fn()[0]
            flat_weights[i] -= 2e-6
            loss_minus = loss_fn()[0]
            flat_weights[i] += 1e-6
            assert abs((loss_plus - loss_minus) / 2e-6 - flat_grad[i]) < 1e-6, name
