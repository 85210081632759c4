"""Brute-force reference implementations of the operators, for small inputs."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash


def spark_hash(*values):
    """Compute Spark's ``xxhash64`` of strings, ``np.int32`` values and longs, skipping nulls."""
    state = 42
    for value in values:
        if isinstance(value, str):
            state = xxhash.xxh64_intdigest(value.encode(), state)
        elif value is not None:
            state = xxhash.xxh64_intdigest(np.asarray(value).tobytes(), state)
    return state - (state >> 63 << 64)


def links_and_classes(ids, adjacency):
    """Return each node's id, degree and lowest id in its connected component.

    ``adjacency`` must be a symmetric boolean matrix.
    """
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            members, frontier = set(), {start}
            while frontier:
                members |= frontier
                frontier = (
                    set(np.flatnonzero(adjacency[list(frontier)].any(axis=0))) - members
                )
            min_id = min((ids[i] for i in members if ids[i] is not None), default=None)
            component_ids |= dict.fromkeys(members, min_id)
    return [
        (ids[i], int(adjacency[i].sum()), component_ids[i]) for i in range(len(ids))
    ]


def jaccard_links(texts):
    words = [(text or "").lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
        for w in words
    ]
    adjacency = np.zeros((len(shingle_sets), len(shingle_sets)), bool)
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if a and 0.7 < len(b) / len(a) < 1.3 and not a.isdisjoint(b):
                adjacency[i, j] = adjacency[j, i] = 5 * len(a & b) >= 4 * len(a | b)
    return adjacency


def cosines(vectors):
    vectors = np.array(vectors, np.float32).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    return np.einsum("id,jd->ij", vectors, vectors) / np.outer(norms, norms)


def is_one_edit(a, b):
    if len(a) == len(b):
        return sum(map(str.__ne__, a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def variant_rows(counts, find_neighbors, min_ratio=5):
    """Yield each word with its canonical form, root, count, neighbor count and canonical count."""
    neighbors = {word: find_neighbors(word) for word in counts}
    canonical_forms = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        canonical_forms[word] = (
            best if best and counts[best] >= min_ratio * counts[word] else None
        )
    for word, canonical in canonical_forms.items():
        root = word
        while canonical_forms[root]:
            root = canonical_forms[root]
        yield word, canonical, root, counts[word], len(neighbors[word]), counts.get(
            canonical
        )


def trie_rows(conversations):
    """Yield one trie node per prefix of ``{conv_id: [(role, text), ...]}``.

    Each row has the node's statistics and a digest of the conversation ids that end there.
    """
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts, saved_words = Counter(), Counter()
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        leaf_counts[prefix] += not child_counts[prefix]
        if prefix:
            word_count = len(re.findall(r"[^ \t-\r]+", prefix[-1][1]))
            saved_words[prefix] += (len(ids_by_prefix[prefix]) - 1) * word_count
            leaf_counts[prefix[:-1]] += leaf_counts[prefix]
            saved_words[prefix[:-1]] += saved_words[prefix]
    for prefix, ids in ids_by_prefix.items():
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        terminal_ids = ",".join(
            str(cid) for cid in ids if len(conversations[cid]) == len(prefix)
        )
        stats = (
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_words[prefix],
        )
        yield ids[0], len(prefix), parent, *stats, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()
