"""Detect credentials in text.

An Aho-Corasick automaton finds the keywords of all rules in one pass. Each rule's regex is then evaluated only at the
offsets where one of its keywords starts. A match must also pass the rule's check, which verifies the checksum for token
formats that embed one.
"""

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from eventledger.llm.frames import sanitize_text
from eventledger.llm.workers import with_arrow_columns

# Sentinel keyword for secrets that are bare digit runs and have no keyword of their own. It marks the start of a run
# of 13 or more lowercase hex digits, located by searching a hex-digit mask of the text.
DIGIT_RUN = "\x80"

_MIN_DIGIT_RUN_LENGTH = 13
_HEX_DIGIT_TRANSLATION = bytes(
    ord("h") if chr(byte) in "0123456789abcdef" else ord(" ") for byte in range(256)
)
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "".join(digit for digit in _BASE62 if digit not in "0OIl")


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` starts with one of the lowercase ``keywords``, compared case-insensitively. The secret is
    the last capture group, or the whole match if there are no groups. It is reported if it has at least ``min_length``
    characters and passes ``check``. The reported span covers the whole match, so an assignment's span starts at its
    name. A rule's matches are leftmost and non-overlapping, including those that fail validation.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    check: Callable[[str], bool] | None = None


def has_crc32_suffix(token: str) -> bool:
    """Return whether the last six characters are the base-62 CRC-32 of the payload after the prefix's underscore."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], _BASE62) == zlib.crc32(body[:-6].encode())


def has_base58_checksum(token: str) -> bool:
    """Return whether the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    value = _decode_base_n(token, _BASE58)
    decoded = value.to_bytes((value.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def has_luhn_digit(number: str) -> bool:
    """Return whether the number ends with a valid Luhn check digit."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


# Heuristic rules that detect secrets by context or format.
GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
    ),
    SecretRule("access", ("akia",), r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", (DIGIT_RUN,), r"[0-9a-f]+", min_length=16),
)

# Published formats with an embedded checksum: code-host and package-registry tokens, wallet keys and card numbers.
CHECKSUM_RULES = (
    SecretRule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_[0-9A-Za-z]{36}(?![0-9A-Za-z])",
        check=has_crc32_suffix,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        check=has_base58_checksum,
    ),
    SecretRule("card", (DIGIT_RUN,), r"\b[2-6][0-9]{12,18}\b", check=has_luhn_digit),
)

DEFAULT_RULES = GENERIC_RULES + CHECKSUM_RULES


def find_secrets(
    docs: DataFrame, *, text: str = "text", rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add a ``secrets`` column with each match's ``kind``, ``start`` and exclusive ``end``, measured in code points.

    Matches are sorted by start offset, then by rule order. Secrets of different kinds may overlap. Null or empty text
    yields an empty list, and long text is scanned without truncation. Duplicate rows are preserved, and any existing
    ``secrets`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        return [list(map(_Scanner(rules).scan, texts.to_pylist()))]

    return with_arrow_columns(
        docs,
        sanitize_text(text),
        scan_batch,
        "secrets array<struct<kind: string, start: bigint, end: bigint>>",
    )


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        self._automaton = ahocorasick.Automaton()
        for keyword in {DIGIT_RUN}.union(*(rule.keywords for rule in rules)):
            self._automaton.add_word(keyword, keyword)
        self._automaton.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        hits, findings = self._keyword_starts(text), []
        for rule, pattern in self._rules if hits else ():
            last_match_end = 0
            for start in sorted(
                start for keyword in rule.keywords for start in hits.get(keyword, ())
            ):
                if start >= last_match_end and (match := pattern.match(text, start)):
                    last_match_end = match.end()
                    secret = match[pattern.groups]
                    if len(secret) >= rule.min_length and (
                        rule.check is None or rule.check(secret)
                    ):
                        findings.append((rule.kind, *match.span()))
        return sorted(findings, key=lambda span: span[1])

    def _keyword_starts(self, text: str) -> dict[str, list[int]]:
        # Encode one byte per code point so that byte offsets match offsets in the original text.
        ascii_bytes = text.encode("ascii", "replace")
        hits = defaultdict(list)
        for last_index, keyword in self._automaton.iter(ascii_bytes.lower().decode()):
            hits[keyword].append(last_index + 1 - len(keyword))
        mask = b" " + ascii_bytes.translate(_HEX_DIGIT_TRANSLATION)
        run = b" " + b"h" * _MIN_DIGIT_RUN_LENGTH
        start = -1
        while (start := mask.find(run, start + 1)) >= 0:
            hits[DIGIT_RUN].append(start)
        return hits


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value
