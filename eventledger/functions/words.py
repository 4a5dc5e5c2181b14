"""Validation and decoding of a log's 32-byte ABI words.

The expressions are the same for every event. Event-specific details come from a ``layout`` column that is
joined to each log, so one pass decodes all events and the query plan does not grow with the manifest.

A layout treats the topics followed by the data as one sequence of words. It has one *slot* per word that holds a
value: its ``kind``, its 1-based byte offset (``start``), and the maximum word for its type (``ceiling``).
``tuples`` gives the first slot (1-based) and the size of each tuple, in reverse order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BYTES = 32
LAYOUT_SCHEMA = """struct<
    topic_count:int, word_count:int,
    slots:array<struct<kind:string, start:int, ceiling:binary>>, tuples:array<struct<first:int, size:int>>>"""

_MAX_UINT32 = f"X'{2**32 - 1:064x}'"
_MAX_UINT64 = f"X'{2**64 - 1:064x}'"
_SLOT_WORD = "substr(words, slot.start, 32)"


def uint256_text(word: str) -> Column:
    """Decode a binary column holding a big-endian 32-byte word to an exact decimal string."""
    return F.expr(_decode_uint_sql(word))


def log_words() -> Column:
    """Concatenate ``topics`` and ``data_hex`` as bytes; null unless they are whole hex words and the topic count matches."""
    return F.expr("""
        CASE WHEN size(topics) = layout.topic_count
              AND forall(topics, topic -> left(topic, 2) IN ('0x', '0X') AND octet_length(topic) = 66)
              AND left(data_hex, 2) IN ('0x', '0X') AND octet_length(data_hex) % 64 = 2
             THEN unhex(concat_ws('', transform(topics, topic -> substr(topic, 3)))) || unhex(substr(data_hex, 3))
        END""")


def is_well_formed() -> Column:
    """Return whether ``words`` is long enough for ``layout`` and every value fits its type. Never null; never raises."""
    return F.expr(f"""
        CASE WHEN octet_length(words) >= 32 * layout.word_count THEN forall(layout.slots, slot -> CASE
            WHEN {_SLOT_WORD} > slot.ceiling THEN false
            WHEN slot.kind = 'string' THEN is_valid_utf8({_decode_string_sql(_SLOT_WORD)})
            ELSE true END)
        END IS TRUE""")


def param_values() -> Column:
    """Decode each parameter in well-formed ``words`` to a string, in ABI order. Tuples become JSON arrays of strings."""
    decoded_slots = f"""transform(layout.slots, slot -> CASE slot.kind
        WHEN 'uint' THEN {_decode_uint_sql(_SLOT_WORD)}
        WHEN 'address' THEN '0x' || lower(hex(substr(words, slot.start + 12, 20)))
        WHEN 'bytes32' THEN '0x' || lower(hex({_SLOT_WORD}))
        WHEN 'bool' THEN string({_SLOT_WORD} = slot.ceiling)
        ELSE {_decode_string_sql(_SLOT_WORD)} END)"""
    return F.expr(f"""aggregate(layout.tuples, {decoded_slots}, (texts, tuple) ->
        slice(texts, 1, tuple.first - 1)
        || array(to_json(slice(texts, tuple.first, tuple.size)))
        || slice(texts, tuple.first + tuple.size, size(texts)))""")


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``. Spark does no subexpression elimination in lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _low_bytes(word: str, num_bytes: int) -> str:
    return f"conv(hex(substr({word}, -{num_bytes})), 16, 10)"


def _decode_string_sql(offset_word: str) -> str:
    """Build SQL that decodes the length-prefixed string at an offset into the data, or null if it is out of bounds."""
    length_word = "substr(words, int(skipped) + 1, 32)"
    length = f"bigint({_low_bytes(length_word, 4)})"
    decode_sql = f"""CASE
        WHEN skipped + 32 > octet_length(words) THEN NULL
        WHEN {length_word} > {_MAX_UINT32} OR skipped + 32 + {length} > octet_length(words) THEN NULL
        ELSE string(substr(words, int(skipped) + 33, int({length}))) END"""
    return _let(
        "skipped",
        f"32 * layout.topic_count + bigint({_low_bytes(offset_word, 4)})",
        decode_sql,
    )


def _decode_uint_sql(word: str) -> str:
    """Build SQL that decodes an unsigned integer word to a decimal string.

    ``conv`` supports up to 64 bits, so wider values use multi-precision base conversion. The word is split into
    ten limbs of seven hex digits. For each group of nine decimal digits, least significant first, each limb is
    multiplied by that group of its own place value, the products are summed, and the excess is carried. The sum of
    ten such products stays below 2^63, so it fits in a long.
    """
    place_values = [16 ** (7 * limb) for limb in reversed(range(10))]
    weights = [
        [value // 10 ** (9 * group) % 10**9 for value in place_values]
        for group in range(9)
    ]
    split_sql = "transform(sequence(1, 64, 7), offset -> bigint(conv(substr(digits, offset, 7), 16, 10)))"
    limbs = _let("digits", f"lpad(hex({word}), 70, '0')", split_sql)
    group_sum = " + ".join(
        ["done.carry", *(f"limbs[{limb}] * weights[{limb}]" for limb in range(10))]
    )
    prepend_sql = "struct(s div 1000000000 AS carry, lpad(string(s % 1000000000), 9, '0') || done.text AS text)"
    padded = f"""aggregate(
        from_json('{weights}', 'array<array<bigint>>'),
        struct(0L AS carry, '' AS text),
        (done, weights) -> {_let("s", group_sum, prepend_sql)}).text"""
    wide_sql = f"trim(LEADING '0' FROM {_let('limbs', limbs, padded)})"
    return f"if({word} > {_MAX_UINT64}, {wide_sql}, {_low_bytes(word, 8)})"
