"""BPE merging as a single Spark expression: a fold over a word's bytes that merges the lowest-ranked pair per step.

The state is an array with one packed integer per part of the word. From the highest bits down, it holds the rank of
merging the part with the next one, the part's position, and its token id. The minimum element is therefore the next
merge, with ties going to the leftmost. Both ends of the array hold a sentinel that never merges.
"""

import json
from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    concat,
    decode,
    from_json,
    get,
    lit,
    shiftleft,
    shiftright,
    size,
    split,
    transform,
    when,
)

TOKEN_BITS, POSITION_BITS = 22, 10
TOKEN_MASK = (1 << TOKEN_BITS) - 1
PART_BITS = TOKEN_BITS + POSITION_BITS
PART_MASK = (1 << PART_BITS) - 1

NO_TOKEN = TOKEN_MASK
NO_MERGE = NO_TOKEN << PART_BITS
END_SENTINEL = NO_MERGE | NO_TOKEN

# Each step copies the word, so the cost of the fold is quadratic in its length.
MAX_WORD_BYTES = 512

# Spark map lookups are linear scans, so the rank map is split into a prime number of small hash buckets.
RANK_BUCKETS = 16_001

# Encodes a word of 1 to `MAX_WORD_BYTES` bytes as token ids.
Merger = Callable[[Column], Column]


def large_literal(value: object, data_type: str) -> Column:
    """Build a large constant from a single JSON string, which the optimizer folds into a literal."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def with_merger(ranks: Mapping[bytes, int], body: Callable[[Merger], Column]) -> Column:
    """Call `body` with a BPE merge function for `ranks` and return the resulting expression.

    When rendering a plan, Spark copies a literal's text once per enclosing expression. The rank map is therefore
    bound at the outermost level, and everything that uses it should go inside `body`.
    """
    byte_tokens = large_literal(
        [ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
    )

    def with_rank_map(rank_map: Column) -> Column:
        def get_pair_rank(left: Column, right: Column) -> Column:
            pair = shiftleft(left, TOKEN_BITS).bitwiseOR(right)
            rank = bind(pair, lambda key: rank_map[key % RANK_BUCKETS][key])
            return coalesce(shiftleft(rank, PART_BITS), lit(NO_MERGE))

        def encode_word(word: Column) -> Column:
            word_bytes = split(decode(word.cast("binary"), "ISO-8859-1"), "")
            return bind(
                transform(word_bytes, lambda byte: byte_tokens[F.ascii(byte)]),
                lambda tokens: _apply_merges(tokens, get_pair_rank),
            )

        return body(encode_word)

    return bind(_build_rank_map(ranks), with_rank_map)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Unlike `transform`, an empty fold does not copy the result."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def _build_rank_map(ranks: Mapping[bytes, int]) -> Column:
    buckets: list[dict[int, int]] = [{} for _ in range(RANK_BUCKETS)]
    for token, rank in ranks.items():
        if len(parts := _find_last_merge_pair(token, ranks)) == 2:
            pair = ranks[parts[0]] << TOKEN_BITS | ranks[parts[1]]
            buckets[pair % RANK_BUCKETS][pair] = rank
    return large_literal(buckets, "array<map<string,bigint>>").cast(
        "array<map<bigint,bigint>>"
    )


def _find_last_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Find the pair that forms `token`. Its bytes always merge in the same order, so no other split needs a rank."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, NO_TOKEN) for left, right in pairwise(parts)
        ]
        i = pair_ranks.index(min(pair_ranks))
        if pair_ranks[i] == NO_TOKEN:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _apply_merges(
    tokens: Column, get_pair_rank: Callable[[Column, Column], Column]
) -> Column:
    def unpack_token(part: Column) -> Column:
        return part.bitwiseAND(TOKEN_MASK)

    def merge_pair(parts: Column, best: Column, index: Column) -> Column:
        """Merge the part `best`, at the 1-based `index`, with the next part."""
        token = shiftright(best, PART_BITS)
        prev_part = parts[index - 2]
        next_part = parts[index + 1]
        updated_parts = array(
            get_pair_rank(unpack_token(prev_part), token).bitwiseOR(
                prev_part.bitwiseAND(PART_MASK)
            ),
            get_pair_rank(token, unpack_token(next_part))
            + best.bitwiseAND(PART_MASK ^ TOKEN_MASK)
            + token,
        )
        return concat(
            F.slice(parts, 1, index - 2),
            updated_parts,
            F.slice(parts, index + 2, MAX_WORD_BYTES),
        )

    def merge_step(parts: Column, _: Column) -> Column:
        def merge_best(best: Column) -> Column:
            index = array_position(parts, best).cast("int")
            return when(best >= NO_MERGE, parts).otherwise(
                bind(index, lambda i: merge_pair(parts, best, i))
            )

        return bind(array_min(parts), merge_best)

    def pack_part(token: Column, position: Column) -> Column:
        return (
            get_pair_rank(token, get(tokens, position + 1))
            + shiftleft(position.cast("bigint"), TOKEN_BITS)
            + token
        )

    def extract_token_ids(parts: Column) -> Column:
        return transform(
            F.slice(parts, 2, size(parts) - 2),
            lambda part: unpack_token(part).cast("int"),
        )

    sentinel = array(lit(END_SENTINEL))
    return aggregate(
        tokens,
        concat(sentinel, transform(tokens, pack_part), sentinel),
        merge_step,
        extract_token_ids,
    )
