"""Small synthetic corpora and reference implementations for the tests."""

import math
import random
import re
import string
from collections import Counter

from gradfree.session import local_table

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "size",
    "count",
    "content",
    "start",
    "score",
    "kept",
    "component_id",
    "shard",
    "copies",
)
DOCUMENTS_SCHEMA = "doc_id bigint" + "".join(
    f", {name} string" for name in ("text", "source", *CONFLICTING_COLUMNS)
)

_COMMON_WORDS = ["the", "of", "is"]
_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sch",
    "é",
    "ba",
    "ño",
    "vi",
    "ex",
    "or",
    "ü",
    "pa",
]


def words(seed, count):
    rng = random.Random(seed)
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.sample(_SYLLABLES, 3))
        )
        for _ in range(count)
    ]


def generate_text(seed, count):
    return " ".join(words(seed, count))


def generate_edited_text(seed, count, n_edits, variant):
    rng = random.Random(f"{seed} {variant}")
    tokens = words(seed, count)
    for position in rng.sample(range(count), n_edits):
        tokens[position] = f"edit{variant}"
    return " ".join(tokens)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    """Split text on ASCII whitespace and punctuation, lowercasing only A-Z."""
    separators = re.escape(string.punctuation + string.whitespace)
    return re.findall(f"[^{separators}]+", (text or "").encode().lower().decode())


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    padded_rows = [
        (*row, "web")[:3] + ("mine",) * len(CONFLICTING_COLUMNS) for row in rows
    ]
    return local_table(spark, padded_rows, DOCUMENTS_SCHEMA)


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def find_similar_components(sets, threshold_pct):
    """Find connected components by all-pairs Jaccard similarity. Empty sets never match."""
    edges = [
        (a, b)
        for a in sets
        for b in sets
        if a < b
        and sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    return components(sets, edges)


class ReferenceBm25:
    """Direct implementation of the BM25 formula, with scores scaled by 64."""

    def __init__(self, texts, rounded=round):
        term_freqs = [Counter(plain_words(text)) for text in texts]
        doc_freqs = Counter(term for freqs in term_freqs for term in freqs)
        mean_length = sum(freqs.total() for freqs in term_freqs) / len(term_freqs)

        def compute_weights(freqs):
            length_norm = 1.2 * (0.25 + 0.75 * freqs.total() / mean_length)
            idf = {
                term: math.log((len(texts) + 1) / (doc_freqs[term] + 0.5))
                for term in freqs
            }
            return {
                t: rounded(64 * idf[t] * tf * 2.2 / (tf + length_norm))
                for t, tf in freqs.items()
            }

        self._weights = [compute_weights(freqs) for freqs in term_freqs]

    def ranking(self, seed, rows):
        """Return (row, score) pairs for the seed query by descending score, breaking ties by row."""
        query_terms = self._weights[seed].keys()
        row_weights = ((row, self._weights[row]) for row in rows)
        scores = [
            (row, sum(weights[term] for term in query_terms & weights.keys()))
            for row, weights in row_weights
        ]
        return sorted(scores, key=lambda pair: (-pair[1], pair[0]))


def extract_spot_chains(text, anchors, length=2, distance=1):
    """Return the set of word chains that begin at an anchor word or a line or sentence start."""
    sentences = map(
        plain_words, re.split(r"[\n\r]|[.!?](?=[\x20\x09-\x0D])", text or "")
    )
    tagged_words = [
        (word, not i or word in anchors)
        for sentence in sentences
        for i, word in enumerate(sentence)
    ]
    chains = set()
    content_words = [word for word, _ in tagged_words if word not in anchors]
    offset = 0
    for word, is_chain_start in tagged_words:
        offset += word not in anchors
        if is_chain_start:
            next_words = content_words[offset : offset + length * distance]
            chains.add((word, *next_words[distance - 1 :: distance]))
    return chains


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right) if left | right else 1
