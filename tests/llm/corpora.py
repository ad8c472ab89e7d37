"""Small synthetic text corpora, with edge-case rows that every operator must handle."""

import os
import random

import pyarrow.parquet as pq

from footfall.plans.bounded import create_local_dataframe

# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row count id key node place first root score features cell topic words start shard"
)
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va".split()
_STOP_WORDS = "the of and to that with".split()


class TextGenerator:
    """Generate random words, sentences and edits, deterministically for a given seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def word(self):
        if self.random.random() < 0.25:
            return self.random.choice(_STOP_WORDS)
        return "".join(self.random.choices(_SYLLABLES, k=self.random.randint(2, 4)))

    def words(self, count):
        return " ".join(self.word() for _ in range(count))

    def prose(self, num_lines):
        return "\n".join(
            " ".join(
                self.words(self.random.randint(6, 14)).capitalize() + "."
                for _ in range(3)
            )
            for _ in range(num_lines)
        )

    def edited(self, text, num_edits):
        """Return the text with random word substitutions, deletions and insertions."""
        words = text.split(" ")
        for _ in range(num_edits):
            index = self.random.randrange(len(words))
            words[index : index + 1] = self.random.choice(
                [[self.word()], [], [words[index], self.word()]]
            )
        return " ".join(words)


def with_edge_case_rows(texts):
    """Return (id, text) rows for the texts, numbered from 0, followed by edge-case rows."""
    generator = TextGenerator(99)
    duplicate_row = (-5, generator.prose(3))
    return [
        *enumerate(texts),
        (-1, None),
        (-2, ""),
        (-3, " \n\t\n"),
        (-4, "日本語 🙂 naïve café\r\nnul\x00byte"),
        duplicate_row,
        duplicate_row,
        (-6, "another text under one id"),
        (-6, "two texts under one id"),
        (None, generator.prose(3)),
        (None, None),
        (2**62, generator.prose(1_500)),
        (2**62 + 1, "x" * 200_000),
    ]


def get_texts_by_id(rows):
    """Map each non-null id to its lexicographically greatest text, ordered by id."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def documents(spark, rows):
    """Create a multi-partition DataFrame with some null sources and conflicting extra columns."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string")
    lang_expr = "element_at(array('en', 'en', 'fr', NULL), int(pmod(hash(doc_id), 4)) + 1) AS lang"
    source_expr = "nullif(concat('site', pmod(doc_id, 3)), 'site0') AS source"
    extra_exprs = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES.split()]
    return df.selectExpr("*", lang_expr, source_expr, *extra_exprs)


def read_sample_table(data_dir, name):
    """Read all rows of a sample table as dicts."""
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_similar_pairs(sets, threshold):
    """Find all key pairs whose sets meet the Jaccard similarity threshold, by brute force."""
    items = list(sets.items())
    return [
        (a, b)
        for index, (a, set_a) in enumerate(items)
        for b, set_b in items[:index]
        if min(len(set_a), len(set_b)) >= 0.5 * max(len(set_a), len(set_b))
        and (overlap := len(set_a & set_b)) / (len(set_a) + len(set_b) - overlap)
        >= threshold
    ]


def get_ngrams(items, width):
    """Return the set of n-grams. A sequence shorter than ``width`` counts as a single n-gram."""
    return {
        tuple(items[start : start + width])
        for start in range(max(len(items) - width + 1, 1))
    }
