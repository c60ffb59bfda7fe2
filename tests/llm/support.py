"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

COMMON_WORDS = "the of and to a in is that it for was on with as be by".split()
_SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo zu".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row_id row_version words tokens start length line kept removed score label held_out node size anchor count"
).split()


def generate_text(seed, num_words, words_per_line=None):
    """Generate synthetic text in which about a third of the words are stop words."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(COMMON_WORDS) + 1)]
    words = [
        (
            rng.choices(COMMON_WORDS, weights)[0]
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]
    step = words_per_line or max(num_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang) rows, adding columns with conflicting names."""
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "lang": pa.array(
                [row[2] if len(row) > 2 else "en" for row in rows], pa.string()
            ),
            **{
                name: pa.array(["extra"] * len(rows), pa.string())
                for name in CONFLICTING_COLUMN_NAMES
            },
        }
    )
    return spark.createDataFrame(table).repartition(partitions)


def make_edge_case_rows(first_id=1000):
    """Return rows with null, empty, blank, very long and non-ASCII text, a duplicate row, a duplicate id and null ids."""
    texts = [
        None,
        "",
        " \t\r\n\n",
        "x",
        generate_text(901, 30_000, 400),
        "y" * 20_000,
        "É 漢字 😀\x00é <|endoftext|>",
    ]
    rows = list(enumerate(texts, start=first_id))
    duplicate_row = (first_id + 50, generate_text(902, 80, 20))
    duplicate_id_rows = [
        (first_id + 51, generate_text(903, 70, 20)),
        (first_id + 51, generate_text(904, 70, 20)),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, generate_text(905, 90, 30)),
        (None, None),
    ]


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns)))
