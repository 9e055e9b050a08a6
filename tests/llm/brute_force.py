"""Pure-Python reference implementations of the corpus operators. Texts are passed as a dict keyed by document id."""

import hashlib
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, product

_ASCII_LOWERCASE_TABLE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def ngrams(tokens: list[str], width: int) -> list[tuple[str, ...]]:
    """Return all n-grams of ``width`` tokens. A shorter, non-empty sequence is returned as a single n-gram."""
    return [
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    ]


def find_pii(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(value):
        return (
            sum(
                (2 * d - 9 * (d > 4)) if n % 2 else d
                for n, d in enumerate(reversed(extract_digits(value)))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def contamination(texts: dict, items: list[tuple], width: int = 10) -> dict:
    """Return each document's word count, contaminated word positions and sorted matching benchmark item ids."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in ngrams(tokenize(text, pattern), width):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    result = {}
    for doc_id, text in texts.items():
        tokens = tokenize(text, pattern)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if (
                    ngram := tuple(tokens[start : start + length])
                ) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        result[doc_id] = (len(tokens), hit_positions, sorted(item_ids - {None}))
    return result


def near_duplicates(texts: dict, width: int, threshold: str) -> dict:
    """Return each document's distinct shingle count, the smallest id in its connected component, and its degree."""
    shingle_sets = {
        doc_id: set(ngrams(tokenize(text), width)) for doc_id, text in texts.items()
    }
    neighbors = defaultdict(list)
    min_jaccard = Fraction(threshold)
    for left_id, right_id in combinations(shingle_sets, 2):
        n_common = len(shingle_sets[left_id] & shingle_sets[right_id])
        if n_common and n_common >= min_jaccard * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - n_common
        ):
            neighbors[left_id].append(right_id)
            neighbors[right_id].append(left_id)
    roots = {}
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in roots:
                roots[doc_id] = root
                stack += neighbors[doc_id]
    return {
        doc_id: (len(shingle_sets[doc_id]), roots[doc_id], len(neighbors[doc_id]))
        for doc_id in shingle_sets
    }


def find_verbatim_repeats(texts: dict, min_words: int = 50) -> dict:
    """Return each document's word positions in ``min_words``-word spans that also occur under a smaller id."""
    first_doc_by_hash = {}
    repeated_positions = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        tokens = tokenize(texts[doc_id])
        for start in range(len(tokens) - min_words + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(tokens[start : start + min_words])), doc_id
                )
                != doc_id
            ):
                repeated_positions[doc_id].update(range(start, start + min_words))
    return repeated_positions


def find_similar_positions(
    text: list, source: list, min_length: int, threshold: Fraction = Fraction(4, 5)
) -> set:
    """Return positions in spans of at least ``min_length`` that are Jaccard-similar to a source span.

    The two spans must have the same first and last elements.
    """
    source_index = defaultdict(list)
    for source_pos, value in enumerate(source):
        source_index[value].append(source_pos)
    matches = {
        (pos, source_pos)
        for pos, value in enumerate(text)
        for source_pos in source_index[value]
    }
    starts = [
        (pos, source_pos)
        for pos, source_pos in matches
        if (pos - 1, source_pos - 1) not in matches
    ]
    ends = [
        (pos + 1, source_pos + 1)
        for pos, source_pos in matches
        if (pos + 1, source_pos + 1) not in matches
    ]
    similar_positions = set()
    for (start, source_start), (end, source_end) in product(starts, ends):
        if min(end - start, source_end - source_start) >= min_length:
            text_set = set(text[start:end])
            source_set = set(source[source_start:source_end])
            if (
                Fraction(len(text_set & source_set), len(text_set | source_set))
                >= threshold
            ):
                similar_positions.update(range(start, end))
    return similar_positions


def find_near_repeats(texts: dict, min_words: int = 50, width: int = 5) -> dict:
    """Return each document's word positions in passages that nearly duplicate a passage under a smaller id."""
    shingles = {
        doc_id: [hash(ngram) for ngram in ngrams(tokenize(text), width)]
        for doc_id, text in texts.items()
    }
    doc_ids_by_shingle = defaultdict(set)
    repeated_positions = find_verbatim_repeats(texts, min_words)
    for doc_id, doc_shingles in sorted(shingles.items()):
        for source_id in set().union(
            *(doc_ids_by_shingle[shingle] for shingle in doc_shingles)
        ):
            if len(repeated_positions[doc_id]) < len(doc_shingles) + width - 1:
                for position in find_similar_positions(
                    doc_shingles, shingles[source_id], min_words - width + 1
                ):
                    repeated_positions[doc_id].update(range(position, position + width))
        for shingle in doc_shingles:
            doc_ids_by_shingle[shingle].add(doc_id)
    return repeated_positions


def compute_mix_targets(
    source_sizes: dict, weights: dict, budget_share: float = 1.5, max_epochs: int = 2
) -> dict:
    """Allocate the budget by weight, repeatedly capping sources at ``max_epochs`` and redistributing the remainder."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        budget = budget_share * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        targets = {
            source: budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        over_limit = {
            source
            for source, target in targets.items()
            if target > max_epochs * source_sizes[source]
        }
        if not over_limit:
            return capped_targets | targets
        capped_targets |= {
            source: max_epochs * source_sizes[source] for source in over_limit
        }


def group_conversations(turns: list[tuple]) -> dict:
    """Group (conv_id, turn, role, text) rows into an ordered list of (role, text) per conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in sorted(
        turns, key=lambda t: (t[1] is None, t[1] or 0, t[2] or "", t[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    return dict(conversations)
