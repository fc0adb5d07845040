"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
import string
from collections import defaultdict
from itertools import combinations

import numpy as np

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def exact_copies(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(_ASCII_LOWERCASE_TABLE)].append(doc_id)
    result = []
    for ids in groups.values():
        max_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        result += [(doc_id, max_id, len(ids), doc_id == max_id) for doc_id in ids]
    return result


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def near_copies(rows: list[tuple], width: int, threshold_pct: int = 80) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if (
            min_size
            and clusters[i] is not clusters[j]
            and 100 * min_size >= threshold_pct * max_size
        ):
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                merged = clusters[i] | clusters[j]
                for member in merged:
                    clusters[member] = merged
    result = []
    for (doc_id, _), doc_shingles, cluster in zip(
        rows, shingle_sets, clusters, strict=True
    ):
        min_id = min(
            (rows[i][0] for i in cluster if rows[i][0] is not None), default=None
        )
        result.append((doc_id, len(doc_shingles), min_id, doc_id == min_id))
    return result


def find_base_secrets(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_nearest_neighbors(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    query = np.array(vectors[query_id])
    scores = [
        (vec_id, float((query * vector).sum()))
        for vec_id, vector in vectors.items()
        if vec_id != query_id and len(vector) == len(query)
    ]
    return sorted(scores, key=lambda hit: (-hit[1], hit[0]))[:k]
