"""Pre-filter a large table by the join keys of a smaller one, without a shuffle.

A key set too large to broadcast still fits in a bitmap of bounded size. As in a Bloom filter, keys
can collide on a bit and cause false positives, so the filter must be followed by an exact join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit
from pyspark.sql.types import StringType

from cuadre.operators.joins import semi_join
from cuadre.operators.lineage import stage

# Up to this many keys can be broadcast directly, so a bitmap would only add Spark jobs.
_FEW_KEYS = 10_000
# Caps the bitmap at 32 MB. Ids less than 268 million apart never collide.
_BITS = 1 << 28
# String keys are hashed, with a false positive rate of about one in this many.
_BITS_PER_TEXT = 32
# Above this key count, more than a fifth of the bits may be set.
_CROWDING_KEYS = _BITS // 4
_WORD_BITS = 64
_BLOCK_WORDS = 32


class KeyFilter:
    """Approximate membership filter on an id or string column. `keys` is read more than once."""

    def __init__(self, keys: DataFrame, on: str = "id") -> None:
        self._on = on
        self._keys = keys.select(on)
        self._blocks = None
        self._count = self._keys.count()
        self._is_text = isinstance(self._keys.schema[on].dataType, StringType)
        if self._count > _FEW_KEYS:
            block_idx, word_idx, bit_mask = _bit_position_sql(self._number(on))
            word_exprs = (
                f"bit_or(if(word = {n}, bit, 0))" for n in range(_BLOCK_WORDS)
            )
            self._blocks = stage(
                self._keys.dropna()
                .selectExpr(
                    f"{block_idx} AS _block",
                    f"{word_idx} AS word",
                    f"{bit_mask} AS bit",
                )
                .groupBy("_block")
                .agg(expr(f"array({', '.join(word_exprs)}) AS _words"))
            )

    @property
    def passes_all(self) -> bool:
        """Whether the key set is too small for a bitmap, so `candidates` returns every row."""
        return self._blocks is None

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching or null key, possibly with false positives."""
        return self._those(df, passing=True)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that `candidates` excludes."""
        return self._those(df, passing=False)

    def matching(self, df: DataFrame, on: str | None = None) -> DataFrame:
        """Return all rows whose `on` column is in the key set, possibly with false positives.

        Spark pushes this filter below an aggregation on that column, reducing its input too.
        """
        on = on or self._on
        if self._blocks is None:
            keys = broadcast(self._keys.toDF("_key"))
            return df.join(keys, col(on) == col("_key"), "left_semi")
        block_matches, bit_is_set = self._tests(on)
        return df.join(broadcast(self._blocks), block_matches & bit_is_set, "left_semi")

    def narrow(self, df: DataFrame, on: str | None = None) -> DataFrame:
        """Like `matching`, but add a semi join if the bitmap would give many false positives."""
        on = on or self._on
        df = self.matching(df, on)
        return (
            semi_join(df, self._keys.toDF(on), on)
            if self._count > _CROWDING_KEYS
            else df
        )

    def _those(self, df: DataFrame, passing: bool) -> DataFrame:
        if self.passes_all:
            return df if passing else df.limit(0)
        block_matches, bit_is_set = self._tests(self._on)
        is_candidate = col(self._on).isNull() | coalesce(bit_is_set, lit(False))
        joined = df.join(broadcast(self._blocks), block_matches, "left")
        return joined.filter(is_candidate == passing).drop("_block", "_words")

    def _tests(self, on: str) -> tuple[Column, Column]:
        """Return the join condition for a key's block and the predicate that its bit is set."""
        block_idx, word_idx, bit_mask = _bit_position_sql(self._number(on))
        return expr(f"{block_idx} = _block"), expr(
            f"(get(_words, {word_idx}) & {bit_mask}) != 0"
        )

    def _number(self, on: str) -> str:
        """Return the SQL expression for a key's bit index."""
        if self._is_text:
            return f"pmod(xxhash64(`{on}`), {min(self._count * _BITS_PER_TEXT, _BITS)})"
        return f"pmod(`{on}`, {_BITS})"


def _bit_position_sql(number: str) -> tuple[str, str, str]:
    """Return SQL expressions for the block index, word index and bit mask of bit `number`."""
    return (
        f"{number} DIV {_WORD_BITS * _BLOCK_WORDS}",
        f"int({number} DIV {_WORD_BITS} % {_BLOCK_WORDS})",
        f"shiftleft(1L, int({number} % {_WORD_BITS}))",
    )
