"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text, width=5):
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def compute_degrees_and_components(ids, edges):
    """Map each node ID to its degree and the minimum ID in its connected component."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    components = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += adjacency[node]
    return {node: (len(adjacency[node]), components[node]) for node in ids}


def jaccard_rows(texts, threshold=0.75, width=5):
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for a dict of texts keyed by ID."""
    shingles = {doc_id: build_shingles(text, width) for doc_id, text in texts.items()}
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def meets_threshold(left, right):
        overlap = len(left & right)
        return overlap and overlap * denominator >= numerator * (
            len(left) + len(right) - overlap
        )

    node_stats = compute_degrees_and_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if meets_threshold(shingles[a], shingles[b])
        ],
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), component, degree)
        for doc_id, (degree, component) in node_stats.items()
    )


def is_valid_vector(vector):
    return (
        vector is not None
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    )


def cosine_rows(rows, threshold=0.93):
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for (ID, vector, label) rows."""
    groups, edges = defaultdict(dict), []
    for vec_id, vector, label in rows:
        if label is not None and is_valid_vector(vector):
            groups[label, len(vector)][vec_id] = vector / np.linalg.norm(vector)
    for unit_vectors in groups.values():
        ids = np.array(list(unit_vectors))
        matrix = np.array(list(unit_vectors.values()))
        edges += ids[np.argwhere(np.triu(matrix @ matrix.T >= threshold, 1))].tolist()
    node_stats = compute_degrees_and_components([row[0] for row in rows], edges)
    return sorted(
        (vec_id, degree, component, vec_id == component)
        for vec_id, (degree, component) in node_stats.items()
    )


def nearest_rows(vectors, query_ids, k=10):
    """Return exact k-NN rows of ``query_id``, ``rank``, ``vec_id`` and ``score`` for a dict of vectors keyed by ID."""
    points = {
        vec_id: np.array(vector, float)
        for vec_id, vector in vectors.items()
        if is_valid_vector(vector)
    }
    rows = []
    for query_id in sorted(set(query_ids) & set(points)):
        query = points[query_id]
        candidates = {
            vec_id: point
            for vec_id, point in points.items()
            if vec_id != query_id and len(point) == len(query)
        }
        nearest = sorted(
            (float(np.sqrt(((point - query) ** 2).sum())), vec_id)
            for vec_id, point in candidates.items()
        )
        rows += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest[:k], 1)
        ]
    return rows


def find_base_secrets(text):
    """Return (kind, start, end) for each match of the three base rules, sorted by start and then rule order."""
    rules = [
        (
            "assign",
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_mix_targets(sizes, weights, budget_ratio=1.5, max_epochs=2):
    """Allocate the budget by weight, repeatedly capping sources at ``max_epochs`` and redistributing the remainder."""
    capped = {}
    while uncapped := [source for source in weights if source not in capped]:
        budget_per_weight = (
            budget_ratio * sum(sizes.values()) - sum(capped.values())
        ) / sum(weights[source] for source in uncapped)
        over_cap = [
            source
            for source in uncapped
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


def extract_letter_runs(text):
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def spelling_rows(occurrences, min_length=6, min_count=5, ratio=5):
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` by trying all single-character edits."""
    counts = Counter(
        word for word in occurrences if word is not None and len(word) >= min_length
    )
    counts = {word: n for word, n in counts.items() if n >= min_count}
    letters = ["", *{letter for word in counts for letter in word}]

    def find_neighbours(word):
        positions = range(len(word) + 1)
        edits = (
            word[:i] + letter + word[i + n_deleted :]
            for i in positions
            for letter in letters
            for n_deleted in (0, 1)
        )
        return {edit for edit in edits if edit in counts} - {word}

    neighbours = {word: find_neighbours(word) for word in counts}
    forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = best if counts.get(best, 0) >= ratio * counts[word] else None

    def find_root(word):
        return word if forms[word] is None else find_root(forms[word])

    return sorted(
        (w, forms[w], find_root(w), n, len(neighbours[w]), counts.get(forms[w]))
        for w, n in counts.items()
    )


def group_ordered_turns(rows):
    """Group (``conv_id``, ``turn``, ``role``, ``text``) rows into ordered (role, text) pairs per conversation."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in turns.items()
    }


def prefix_rows(conversations):
    """Compute the expected ``PrefixTrie.nodes`` rows from each conversation's list of turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_chars = Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_chars[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1]) if node else 0
            )

    def build_row(node, ids):
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        stats = (
            len(ids),
            child_counts[node],
            leaf_counts[node],
            saved_chars[node],
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
        return ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None, *stats

    return sorted(build_row(node, ids) for node, ids in ids_by_prefix.items())


def balanced_pieces(lengths, capacity, cost_fn, min_split_length):
    """Compute the expected ``pack_balanced`` output by scanning all sequences for each piece."""
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    placements = []

    def remaining_capacity(sequence):
        return capacity - sum(length for _, length in sequence)

    def total_cost(sequence):
        return sum(cost_fn(length) for _, length in sequence)

    while pending:
        pending.sort()
        neg_length, item, item_offset = pending.pop(0)
        target = min(
            (
                sequence
                for sequence in sequences
                if remaining_capacity(sequence) >= -neg_length
            ),
            key=total_cost,
            default=None,
        )
        if target is None:
            target = min(
                sequences,
                key=lambda sequence: (
                    -remaining_capacity(sequence),
                    total_cost(sequence),
                ),
            )
            if remaining_capacity(target) < min_split_length:
                sequences.append(target := [])
        length, sequence_offset = min(
            -neg_length, remaining_capacity(target)
        ), capacity - remaining_capacity(target)
        target.append((item, length))
        placements.append((item, item_offset, length, target[0][0], sequence_offset))
        if length < -neg_length:
            pending.append((neg_length + length, item, item_offset + length))
    return placements
