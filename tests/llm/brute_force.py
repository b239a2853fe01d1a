"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from itertools import groupby

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def simhash(text, shingle_size=3):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    is_set = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if is_set[bit])


def find_connected_components(num_nodes, has_edge):
    """Return the connected component of each node, as a set of node indices."""
    components = {}
    for node in range(num_nodes):
        if node not in components:
            members = [node]
            for member in members:
                members += [
                    i
                    for i in range(num_nodes)
                    if has_edge(member, i) and i not in members
                ]
            components |= dict.fromkeys(members, frozenset(members))
    return [components[node] for node in range(num_nodes)]


def smallest_id(ids, members):
    return min(
        (ids[member] for member in members if ids[member] is not None), default=None
    )


def mark_duplicate_words(docs, window_size):
    """Return a mask per (id, text) marking the words in any previously seen window."""
    seen, masks = set(), {}
    distinct_docs = {(doc.doc_id, doc.text) for doc in docs}
    for doc_id, text in sorted(
        distinct_docs, key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        words = split_words(text)
        masks[doc_id, text] = is_removed = [False] * len(words)
        for start in range(len(words) - window_size + 1):
            passage = tuple(words[start : start + window_size])
            if passage in seen:
                is_removed[start : start + window_size] = [True] * window_size
            seen.add(passage)
    return masks


def mark_duplicate_bytes(docs, width):
    """Return a mask per text marking the bytes in any repeated substring of ``width`` bytes."""
    texts = [(doc.text or "").encode() for doc in docs]
    counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    masks = {}
    for text in texts:
        masks[text] = is_removed = [False] * len(text)
        for start in range(len(text) - width + 1):
            if counts[text[start : start + width]] > 1:
                is_removed[start : start + width] = [True] * width
    return masks


def drop_marked(items, mask):
    return [item for item, is_marked in zip(items, mask, strict=True) if not is_marked]


def get_marked_spans(mask):
    runs = [list(run) for _, run in groupby(range(len(mask)), mask.__getitem__)]
    return [(run[0], len(run)) for run in runs if mask[run[0]]]


def allocate_budget(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, capping sources at ``max_epochs`` until none exceeds it."""
    allocations = {source: 0 for source in sizes if not weights.get(source)}
    while pending := [source for source in sizes if source not in allocations]:
        scale = (budget * sum(sizes.values()) - sum(allocations.values())) / sum(
            map(weights.get, pending)
        )
        capped = [
            source
            for source in pending
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        allocations |= {
            s: min(scale * weights[s], max_epochs * sizes[s]) for s in capped or pending
        }
    return allocations
