"""Small corpora for tests. All text is synthetic."""

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "12 345 !!",
    "İstanbul ǅ ẞ ΟΔΟΣ \U0001f600\U0001f600 漢字 かな é\x00",
    "one\r\ntwo\r\n\r\none\r\n",
    "<s> <|endoftext|> <0x41>",
    "la " * 400,
    "z" * 9_000,
]


def make_documents_df(spark, texts, ids=None, **columns):
    ids = range(len(texts)) if ids is None else ids
    data = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **columns,
    }
    return spark.createDataFrame(pa.table(data)).repartition(2)


def collect_sorted_records(df):
    """Collect rows as dictionaries, sorted by ``doc_id`` ascending with nulls last."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def column(df, name):
    return [row[name] for row in collect_sorted_records(df)]


def read_records(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def generate_words(rng: Random, count, alphabet="abcdefghijklmnopqrstuvwxyz"):
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(rng: Random, count):
    return " ".join(generate_words(rng, count))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def jaccard(left, right):
    return len(left & right) / len(left | right)


def find_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, as defined by ``has_edge``."""
    roots = {}
    for start in sorted(nodes):
        stack = [] if start in roots else [start]
        roots.setdefault(start, start)
        while stack:
            node = stack.pop()
            neighbors = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots |= dict.fromkeys(neighbors, start)
            stack += neighbors
    return roots
