"""Synthetic text generation and slow but simple reference implementations of the operators."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import batched, combinations, compress, pairwise

from scoreloom.llm.quality_rules import BOILERPLATE, MENU_LINES


def collect_sorted(df) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    syllables = ["an", "ber", "co", "den", "é", "li", "mo", "st", "ur"]
    words = ("".join(rng.choices(syllables, k=4)) for _ in range(n_words))
    endings = {0: ".\n", 12: ". ", 24: ". "}
    return (
        "".join(
            word + endings.get(i % 36, " ") for i, word in enumerate(words, 1)
        ).rstrip(". \n")
        + "."
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def is_junk_line(line: str, is_duplicate: bool) -> bool:
    """Check a line against the default navigation, boilerplate and punctuation rules, as documented."""
    words = re.findall(r"\S+", line, re.ASCII)
    n_separators = len(re.findall(r"[|»›]| [>·•] ", line))
    n_noise_chars = len("".join(re.findall(r"[#*$%&|<>]|!!|\?\?", line)))
    return any(
        [
            line.lower().strip(" .…<>«»") in MENU_LINES,
            n_separators >= 2 and (len(words) - n_separators) / (n_separators + 1) <= 4,
            len(words) <= 30 and re.search("|".join(BOILERPLATE), line.lower()),
            len(words) >= 5
            and (
                is_duplicate
                or sum(left == right for left, right in pairwise(words)) / len(words)
                > 0.4
            ),
            len(words) < 10
            and not re.search(r"[.!?…。！？؟।]([^0-9a-z]|$)|[:;,]$", line),
            n_noise_chars > 2 and n_noise_chars > len(line) / 10,
        ]
    )


def allocate_budget(
    budget: float, capacities: dict[tuple, int], weights: list[dict], depth: int = 0
) -> dict[tuple, float]:
    """Allocate a budget to leaves by weight, capping each branch at its capacity and giving the excess to siblings."""
    if depth == len(weights):
        return dict.fromkeys(capacities, budget)
    branches, shares = {}, {}
    for path, capacity in capacities.items():
        branches.setdefault(path[depth], {})[path] = capacity
    while active_weights := {
        name: weights[depth].get(name, 1) for name in branches if name not in shares
    }:
        rate = (budget - sum(shares.values())) / sum(active_weights.values())
        targets = {name: rate * weight for name, weight in active_weights.items()}
        capped = {
            name: sum(branches[name].values())
            for name in targets
            if sum(branches[name].values()) < targets[name]
        }
        shares |= capped or targets
    allocations = (
        allocate_budget(shares[name], branch, weights, depth + 1)
        for name, branch in branches.items()
    )
    return {
        path: share for allocation in allocations for path, share in allocation.items()
    }


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def segmentations(text: str, vocabulary) -> dict[tuple[int, ...], float]:
    """Map every segmentation of the text, as a tuple of piece ids, to its total log probability."""
    byte_ids = set(vocabulary.byte_ids.tolist())
    piece_to_id = {
        piece.decode(): i
        for i, piece in enumerate(vocabulary.spellings.to_pylist())
        if i not in byte_ids
    }

    def segment(suffix: str):
        if not suffix:
            yield ()
            return
        heads = [
            ((piece_to_id[suffix[:size]],), size)
            for size in range(1, len(suffix) + 1)
            if suffix[:size] in piece_to_id
        ]
        if suffix[0] not in piece_to_id:
            heads.append(
                (tuple(vocabulary.byte_ids[list(suffix[0].encode())].tolist()), 1)
            )
        for head, size in heads:
            yield from (head + tail for tail in segment(suffix[size:]))

    return {ids: vocabulary.log_probs[list(ids)].sum() for ids in segment(text)}


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def find_similar_pairs(
    texts: list, width: int, threshold_percent: int
) -> dict[tuple[int, int], int]:
    """Return the shared shingle count of each pair of texts whose Jaccard similarity meets the threshold."""
    shingle_sets = [shingle_set(text, width) for text in texts]
    return {
        (i, j): len(left & right)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    }


def label_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(*fields) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's inclusion proof: its left and right siblings at every level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for proof, position in zip(proofs, positions):
            group, offset = groups[position // arity], position % arity
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [sha256(*group) for group in groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def build_expected_manifest(rows: list[tuple], arity: int) -> list[tuple]:
    """Return ``(id, source, position, leaf, subroot, root, proof)`` per row. Rows must start with id and source."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    source_entries = [
        sorted(
            (row[0] is not None, row[0], hash_leaf(*row))
            for row in rows
            if row[1] == source
        )
        for source in sources
    ]
    trees = [
        merkle_tree([leaf for *_, leaf in entries], arity) for entries in source_entries
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (
            doc_id,
            source,
            position,
            leaf,
            subroot,
            root,
            proofs[position] + subroot_proof,
        )
        for source, entries, (subroot, proofs), subroot_proof in zip(
            sources, source_entries, trees, subroot_proofs
        )
        for position, (_, doc_id, leaf) in enumerate(entries)
    ]


def bm25_top_k(
    docs: list[tuple], queries: list[tuple], top_k: int, k1_tenths: int, b_percent: int
) -> list[tuple]:
    """Return the top ``(item_id, rank, doc_id, score)`` hits per query using brute-force BM25 scoring."""

    def count_terms(text):
        return Counter(
            term.lower()
            for term in re.findall(rb"[0-9A-Za-z\x80-\xff]+", (text or "").encode())
        )

    doc_terms = [
        (doc_id, count_terms(text)) for doc_id, text in docs if count_terms(text)
    ]
    terms_by_query = {}
    for item_id, text in queries:
        terms_by_query.setdefault(item_id, set()).update(count_terms(text))
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    n_terms = sum(tf.total() for _, tf in doc_terms)

    def score(tf, query_terms):
        length_norm = (
            100 - b_percent + b_percent * tf.total() * len(doc_terms) // n_terms
        )
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + k1_tenths * length_norm))
            for term in query_terms & tf.keys()
        )

    hits = []
    for item_id, query_terms in terms_by_query.items():
        ranked = sorted(
            (-score(tf, query_terms), doc_id is None, doc_id)
            for doc_id, tf in doc_terms
        )[:top_k]
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked, 1)
            if neg_score
        ]
    return hits


def remove_repeated_spans(
    texts: list, window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's removed spans and remaining bytes, finding duplicates by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window_size]
        for data in encoded
        for start in range(len(data) - window_size + 1)
    )
    results = []
    for data in encoded:
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - window_size + 1):
            if counts[data[start : start + window_size]] > 1:
                keep_mask[start : start + window_size] = bytes(window_size)
        results.append(
            (
                [match.span() for match in re.finditer(b"\0+", keep_mask)],
                bytes(compress(data, keep_mask)),
            )
        )
    return results
