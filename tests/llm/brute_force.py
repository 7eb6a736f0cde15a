"""Brute-force reference implementations of the text operators, using a dict of texts keyed by document ID."""

import re
from collections import Counter
from hashlib import sha256
from itertools import combinations, groupby
from math import log10
from zlib import crc32

Texts = dict[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def assign_fold(doc_id: int, n_folds: int) -> int:
    return crc32(str(doc_id).encode()) % n_folds


def windows(items, width: int) -> list:
    items = items if isinstance(items, bytes) else tuple(items)
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def mark_repeated_ngrams(sequences: dict, width: int) -> dict[int, list[bool]]:
    seen, masks = set(), {}
    for doc_id, items in sorted(sequences.items()):
        ngrams, masks[doc_id] = windows(items, width), [False] * len(items)
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                masks[doc_id][start : start + width] = [True] * width
        seen.update(ngrams)
    return masks


def repeated_passages(texts: Texts, width: int = 13) -> dict[int, tuple]:
    tokens_by_doc = {doc_id: words(text) for doc_id, text in texts.items()}
    return {
        doc_id: (
            len(mask),
            sum(mask),
            digest(
                " ".join(
                    word
                    for word, is_repeated in zip(tokens_by_doc[doc_id], mask)
                    if not is_repeated
                )
            ),
        )
        for doc_id, mask in mark_repeated_ngrams(tokens_by_doc, width).items()
    }


def repeated_bytes(texts: Texts, width: int = 50) -> dict[int, tuple]:
    bytes_by_doc = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return {
        doc_id: (
            len(mask),
            sum(mask),
            sum(is_repeated for is_repeated, _ in groupby(mask)),
            digest(
                bytes(
                    byte
                    for byte, is_repeated in zip(bytes_by_doc[doc_id], mask)
                    if not is_repeated
                )
            ),
        )
        for doc_id, mask in mark_repeated_ngrams(bytes_by_doc, width).items()
    }


def unigram_scores(texts: Texts) -> dict[int, tuple]:
    tokens_by_doc = {
        doc_id: [*words(lower(text)), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if assign_fold(doc_id, 7) != 2
        for token in tokens
    )
    total = counts.total()
    return {
        doc_id: (
            assign_fold(doc_id, 7) == 2,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    }


def expected_contamination(
    texts: Texts, benchmark_items: list[tuple], width: int = 10
) -> dict[int, tuple]:
    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        if tokens := terms(text):
            for ngram in windows(tokens, min(width, len(tokens))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    results = {}
    for doc_id, text in texts.items():
        tokens = terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in widths:
            for start, ngram in enumerate(windows(tokens, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        results[doc_id] = (
            len(tokens),
            len(matched_positions),
            len(matched_item_ids),
            digest(",".join(sorted(map(str, matched_item_ids)))),
            bool(matched_positions),
        )
    return results


def statistics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = windows(tokens, 3)
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    is_low_quality = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        is_low_quality,
    )


def expected_source_targets(
    source_sizes: dict[str | None, int],
) -> dict[str | None, float]:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2.0 * source_sizes[source]
            for source in targets
            if targets[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def near_duplicates(
    texts: Texts, width: int = 4, percent: int = 85
) -> dict[int, tuple]:
    tokens_by_doc = {doc_id: words(lower(text)) for doc_id, text in texts.items()}
    shingles = {
        doc_id: set(windows(tokens, min(width, len(tokens)))) if tokens else set()
        for doc_id, tokens in tokens_by_doc.items()
    }
    neighbours = {doc_id: [] for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            neighbours[a].append(b)
            neighbours[b].append(a)
    roots = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in roots:
                roots[doc_id] = root
                stack += neighbours[doc_id]
    return {
        doc_id: (len(shingles[doc_id]), roots[doc_id], len(neighbours[doc_id]))
        for doc_id in shingles
    }


def one_edit_apart(a: list[str], b: list[str]) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = (a, b) if len(a) > len(b) else (b, a)
    is_candidate = len(a) == len(b) + 1 and (a[0] == b[0] or a[-1] == b[-1])
    return is_candidate and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected_line_dedup(texts: Texts, min_words: int = 6) -> dict[int, tuple]:
    seen_by_length, results = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            tokens = words(line)
            lengths = [
                length
                for length in range(len(tokens) - 1, len(tokens) + 2)
                if min(length, len(tokens)) >= min_words
            ]
            is_near_duplicate = any(
                one_edit_apart(tokens, other)
                for length in lengths
                for other in seen_by_length.get(length, [])
            )
            if not tokens or not (
                is_near_duplicate or tokens in seen_by_length.get(len(tokens), [])
            ):
                retained_lines.append(line)
            seen_by_length.setdefault(len(tokens), []).append(tokens)
        results[doc_id] = (
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return results


def summarise_definite_secrets(text: str | None) -> tuple:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = sorted(
        (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
        for rule_idx, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(rule_idx for _, rule_idx, _ in spans)
    return (
        counts[0],
        counts[1],
        counts[2],
        digest(",".join(label for _, _, label in spans)),
    )
