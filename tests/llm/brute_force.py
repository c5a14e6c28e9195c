"""Brute-force reference implementations of the operators. Documents and items are (id, text) pairs."""

import base64
import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import regex
import tiktoken
import xxhash

from starsift.llm.bpe import RANK_FILE, SPLIT_PATTERN


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def ascii_lowercase(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lowercase(text))


def compute_contamination(
    docs: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    """Return each document's id, word count, matched word count, item ids and contamination flag."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = words(text)
        for start in range(max(len(item_words) - window + 1, 1) if item_words else 0):
            ngram_index[tuple(item_words[start : start + window])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    report = []
    for doc_id, text in docs:
        doc_words = words(text)
        hits = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(doc_words) - size + 1):
                if ids := ngram_index.get(tuple(doc_words[start : start + size])):
                    hits.update(range(start, start + size))
                    matched_ids |= ids
        item_ids = sorted(map(str, matched_ids - {None}))
        report.append(
            (
                doc_id,
                len(doc_words),
                len(hits),
                item_ids,
                bool(hits) and 20 * len(hits) >= len(doc_words),
            )
        )
    return report


@cache
def encoding(name: str = RANK_FILE) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def find_rule_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def is_valid_card(match: str) -> bool:
        reversed_digits = extract_digits(match)[::-1]
        doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
        return (
            16 <= len(reversed_digits) <= 19
            and (sum(reversed_digits[::2]) + doubled_sum) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_propagated_spans(
    texts: list[str], candidate_regex: str, secret_regex: str
) -> list[list[tuple[int, int]]]:
    """Find identifier spans by propagating confidence from rule matches and secret assignments."""

    def tokenize(gap: str) -> list[str]:
        normalized = regex.sub(r"\p{N}+", "0", gap.lower())
        return regex.findall(r"\p{L}+|0|[^ \t-\r\p{L}0]+", normalized)

    def build_patterns(left: list[str], right: list[str]) -> list[str]:
        valid_widths = [
            (a, b) for a, b in context_widths if a <= len(left) and b <= len(right)
        ]
        return [
            " ".join([*left[len(left) - a :], "<>", *right[:b]])
            for a, b in valid_widths
        ]

    context_widths = [(1, 0), (2, 0), (3, 0), (0, 2), (1, 1)]
    values_by_pattern, background_counts, scores, unmatched = (
        defaultdict(set),
        Counter(),
        {},
        [],
    )
    for text in texts:
        gaps, rule_spans = list(
            map(tokenize, re.split(candidate_regex, text, flags=re.A))
        ), find_rule_spans(text)
        for gap, i in (
            (gap, i) for gap in gaps for i in range(len(gap)) if gap[i].isalnum()
        ):
            background_counts.update(
                build_patterns(gap[max(i - 3, 0) : i], gap[i + 1 : i + 3])
            )
        unmatched.append([])
        for match, left, right in zip(
            re.finditer(candidate_regex, text, re.A), gaps, gaps[1:]
        ):
            related = [
                context
                for context in build_patterns(left, right)
                if regex.search(r"\p{L}", context)
            ]
            overlaps_rule = any(
                start < match.end() and match.start() < end
                for _, start, end in rule_spans
            )
            if overlaps_rule or any(
                re.search(secret_regex, context) for context in related
            ):
                scores[match[0].lower()] = 1.0
            unmatched[-1] += [] if overlaps_rule else [match]
            for context in related:
                values_by_pattern[context].add(match[0].lower())

    def fails_validation(value: str) -> bool:
        format_match = re.fullmatch(r"\d+(\.\d+){3}|\d([ -]?\d){15,18}", value)
        return bool(format_match) and not find_rule_spans(value)

    while True:
        error_probs = defaultdict(lambda: 1.0)
        for pattern, related in values_by_pattern.items():
            known_scores = [scores[value] for value in related if value in scores]
            confidence = round(
                sum(known_scores) / (len(related) + background_counts[pattern] + 1), 9
            )
            for value in (
                related - set(scores)
                if len(known_scores) >= 3 and confidence >= 0.6
                else ()
            ):
                if not fails_validation(value):
                    error_probs[value] *= 1 - confidence
        if not error_probs:
            return [
                [m.span() for m in candidates if m[0].lower() in scores]
                for candidates in unmatched
            ]
        scores |= {value: 1 - error_prob for value, error_prob in error_probs.items()}


def simhash(text: str | None) -> int:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", ascii_lowercase(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(fingerprints: list[int], max_distance: int = 3) -> np.ndarray:
    """Label each fingerprint with the smallest index in its Hamming-distance connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels


def cluster_near_duplicates(docs: list[tuple]) -> list[tuple]:
    """Return each document's id, its SimHash fingerprint and the smallest id in its cluster."""
    docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0))
    hashes = [simhash(text) for _, text in docs]
    return [
        (doc[0], h, docs[root][0])
        for doc, h, root in zip(docs, hashes, components(hashes))
    ]


def remove_repeated_substrings(docs: list[tuple], size: int = 200) -> list[tuple]:
    """Return each document's id, byte count, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[i : i + size] for text in texts for i in range(len(text) - size + 1)
    )
    report = []
    for (doc_id, _), text in zip(docs, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if counts[text[i : i + size]] > 1:
                mask[i : i + size] = b"\1" * size
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        report.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(b for b, masked in zip(text, mask) if not masked),
            )
        )
    return report


def build_warc_records(pages: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    """Map each (id, URL, html) page to (id, size, digest, record type, referenced response id)."""
    report = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            pid
            for pid, _, other in pages
            if (other or "") == (html or "") and pid is not None
        ]
        response_id = (
            max(matching_ids, default=None)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        record_fields = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        report.append((page_id, len(payload), digest, *record_fields))
    return report


def group_turns_by_conversation(rows: list[tuple]) -> dict[int, list[tuple]]:
    """Group (id, turn, role, text) rows into ordered (role, text) pairs per conversation."""
    turns_by_id = defaultdict(list)
    sort_keys = [
        (turn is not None, turn or 0, role or "", text or "")
        for _, turn, role, text in rows
    ]
    for key, (conv_id, *_) in sorted(zip(sort_keys, rows), key=lambda pair: pair[0]):
        if conv_id is not None:
            turns_by_id[conv_id].append(key[2:])
    return dict(turns_by_id)


def build_trie_nodes(turns_by_id: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(turns_by_id.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts, saved_bytes = Counter(), Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_bytes[node[:depth]] += (len(ids) - 1) * len(
                node[-1][1].encode() if node else b""
            )
    return [
        (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            leaf_counts[node],
            saved_bytes[node],
            sha256(
                ",".join(str(cid) for cid in ids if len(turns_by_id[cid]) == len(node))
            ),
        )
        for node, ids in ids_by_prefix.items()
    ]


def product_quantize(
    vectors: list[list[float]],
    n_subspaces: int = 16,
    n_centroids: int = 64,
    n_iter: int = 2,
) -> tuple[list[bytes], list[int], np.ndarray]:
    """Return the codes, squared errors and codebooks. The first vectors seed the centroids."""
    points = np.array(
        [[math.floor(256 * x) for x in vector] for vector in vectors], object
    )
    points = points.reshape(len(vectors), n_subspaces, -1).swapaxes(0, 1)
    codebooks = points[:, :n_centroids].copy()
    for iteration in range(n_iter + 1):
        sq_dists = ((points[:, :, None] - codebooks[:, None]) ** 2).sum(axis=3)
        nearest = sq_dists.argmin(axis=2)
        for subspace, centroid in (
            np.ndindex(codebooks.shape[:2]) if iteration < n_iter else ()
        ):
            if len(cluster := points[subspace, nearest[subspace] == centroid]):
                codebooks[subspace, centroid] = cluster.sum(axis=0) // len(cluster)
    return (
        list(map(bytes, nearest.T.tolist())),
        sq_dists.min(axis=2).sum(axis=0).tolist(),
        codebooks,
    )
