"""Brute-force reference implementations of the corpus operators in plain Python."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from xxhash import xxh64_intdigest

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
    return [" ".join(tokens[start : start + width]) for start in starts]


def simhash(text):
    hashes = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles(text, 4)
    ]
    bits = (
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    )
    return int("".join(bits) or "0", 2)


def jaccard(left, right):
    left = set(shingles(left, 5))
    right = set(shingles(right, 5))
    return len(left & right) / len(left | right) if left or right else 1.0


def connected_components(fingerprints, max_distance=4):
    """Given fingerprints by ID, map each ID to the smallest ID in its connected component."""
    parent = {node: node for node in fingerprints}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {node: find(node) for node in fingerprints}


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def index_benchmark_windows(items, width=10):
    """Build an inverted index of word window to item IDs from (item ID, text) pairs."""
    windows = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - width + 1, 1) if tokens else 0):
            windows[tuple(tokens[start : start + width])].add(item_id)
    return dict(windows)


def measure_overlap(text, windows):
    """Return the word count, number of words in matching windows, and sorted matching item IDs."""
    tokens = words(text)
    matched_positions = set()
    item_ids = set()
    for width in {len(window) for window in windows}:
        for start in range(len(tokens) - width + 1):
            if matched_ids := windows.get(tuple(tokens[start : start + width])):
                matched_positions.update(range(start, start + width))
                item_ids |= matched_ids
    return len(tokens), len(matched_positions), sorted(item_ids - {None})


def contains_phrase_with_slop(document, phrase, slop):
    def contains_subsequence(window):
        remaining = iter(window)
        return all(word in remaining for word in phrase)

    return any(
        contains_subsequence(document[i : i + len(phrase) + slop])
        for i in range(len(document))
    )


def _extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_valid_card_number(match):
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


PERSONAL_DATA_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_FORMATS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def find_valid_matches(text, formats):
    """Return (kind, start, end) tuples sorted by start, with ties in the order of `formats`."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def summarize_spans(text, formats):
    """Return the valid match count for each kind, followed by a digest of the serialized spans."""
    spans = find_valid_matches(text, formats)
    counts = Counter(kind for kind, _, _ in spans)
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (*(counts[kind] for kind in formats), sha256(serialized))
