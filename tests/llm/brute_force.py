"""Brute-force reference implementations of the exact operators, in plain Python."""

import re
from collections import Counter
from itertools import combinations

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | None, pattern: str = WHITESPACE_TOKEN_PATTERN) -> list[str]:
    return re.findall(
        pattern, re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )


def ngrams(tokens: list[str], n: int) -> list[tuple]:
    """Return all n-grams. A non-empty input with fewer than ``n`` tokens yields one shorter n-gram."""
    return [
        tuple(tokens[i : i + n])
        for i in range(max(len(tokens) - n + 1, min(len(tokens), 1)))
    ]


def find_generic_secrets(text: str | None) -> list[tuple]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def contamination(
    texts: list, items: list[tuple], window: int = 10
) -> list[tuple[set[int], list]]:
    """Return the contaminated word positions and the sorted keys of matching benchmark items for each text."""
    keys_by_ngram = {}
    for key, item in items:
        for ngram in ngrams(words(item, NORMALIZED_WORD_PATTERN), window):
            keys_by_ngram.setdefault(ngram, set()).add(key)
    results = []
    for text in texts:
        tokens = words(text, NORMALIZED_WORD_PATTERN)
        hit_positions = set()
        keys = set()
        for length in set(map(len, keys_by_ngram)):
            for i in range(len(tokens) - length + 1):
                if matched_keys := keys_by_ngram.get(tuple(tokens[i : i + length])):
                    hit_positions.update(range(i, i + length))
                    keys |= matched_keys
        results.append((hit_positions, sorted(keys - {None})))
    return results


def cluster_near_duplicates(
    rows: list[tuple], shingle_words: int = 5, percent: int = 80
) -> list[tuple]:
    """Return (key, shingle count, minimum key in the connected component, link count) for each row."""
    shingles = [set(ngrams(words(text), shingle_words)) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts.update((a, b))
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for member in merged:
                    components[member] = merged
    min_keys = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [
        (key, len(shingles[i]), min_keys[i], link_counts[i])
        for i, (key, _) in enumerate(rows)
    ]


def text_statistics(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    text = text or ""
    tokens = re.findall(WHITESPACE_TOKEN_PATTERN, text)
    lines = [
        line for line in text.split("\n") if re.search(WHITESPACE_TOKEN_PATTERN, line)
    ]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        sum(
            any(counts[trigram] > 1 for trigram in trigrams[max(i - 2, 0) : i + 1])
            for i in range(len(tokens))
        ),
    )
