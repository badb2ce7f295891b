"""Helpers for building small test corpora. All prose is synthetic, generated from random syllables."""

import random
import re
import string

import pyarrow as pa

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "x",
    "\x00 \x1c\x85  ﻿",
    "Ünï çödé İß é 中文 😀 ▁ �",
    "<s> </s> <|endoftext|> it's",
    "z" * 30_000,
    "7" * 30_000,
    "a b " * 10_000,
]


def generate_prose(seed, num_words):
    """Generate ``num_words`` random words, grouped into sentences and paragraphs."""
    rng = random.Random(seed)
    parts = []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        separator = ".\n" if position % 48 == 0 else ". " if position % 12 == 0 else " "
        parts.append(word + ("." if position == num_words else separator))
    return "".join(parts)


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def split_into_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def documents(spark, texts, ids=None):
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: row[0])
