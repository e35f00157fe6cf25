"""Brute-force reference implementations used to verify the operators."""

import hashlib
import re
from collections import Counter

import xxhash


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(words: list[str], length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def contamination(docs, items, window: int = 13):
    """Yield (doc_id, word count, matched word count, sorted item ids) per distinct document."""
    ngram_index = {}
    for item_id, text in items:
        if words := split_normalized_words(text):
            for ngram in windows(words, min(window, len(words))):
                ngram_index.setdefault(ngram, set()).add(
                    "" if item_id is None else str(item_id)
                )
    lengths = set(map(len, ngram_index))
    for doc_id, text in dict.fromkeys(docs):
        words = split_normalized_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(item_ids)


def deduplicate_substrings(docs, window: int = 50):
    """Yield (doc_id, word count, remaining words) per row, removing n-grams found in lower ids."""
    min_doc_ids = {}
    for doc_id, text in docs:
        for ngram in windows(split_words(text), window) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in docs:
        words, removed = split_words(text), set()
        for start, ngram in enumerate(windows(words, window)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed.update(range(start, start + window))
        yield doc_id, len(words), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = windows(words, min(3, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    bits = [
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    ]
    return int("".join(bits) or "0", 2)


def hamming_components(fingerprints, max_distance: int) -> set[frozenset]:
    unvisited, components = set(fingerprints), set()
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                x for x in unvisited if ((node ^ x) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        components.add(frozenset(component))
    return components


def text_statistics(text: str | None) -> tuple:
    """Count words, code points in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(ngrams := windows(words, 8))
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def _find_spans(text: str | None, rules: dict) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def find_strong_secrets(text: str | None) -> list[tuple]:
    assignment_pattern = (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    )
    rules = {
        "assign": (assignment_pattern, lambda match: len(match[2]) >= 6),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
    }
    return _find_spans(text, rules)


def find_pii(text: str | None) -> list[tuple]:
    def digits(match) -> list[int]:
        return [int(character) for character in match[0] if character.isdigit()]

    def passes_luhn(card_digits: list[int]) -> bool:
        weighted = [
            digit * (1 + pos % 2) for pos, digit in enumerate(reversed(card_digits))
        ]
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 14 <= len(digits(m)) <= 19 and passes_luhn(digits(m)),
        ),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    return _find_spans(text, rules)


def span_report(doc_id: int, spans: list[tuple], kinds: tuple[str, ...]) -> tuple:
    """Return the document id, the span count per kind and the SHA-256 of the serialized spans."""
    counts = Counter(kind for kind, _, _ in spans)
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return doc_id, *(counts[kind] for kind in kinds), sha256(serialized)
