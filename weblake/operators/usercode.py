"""Running user-written Python code on Spark, the vectorized way.

* ``canonical_ip`` -- a scalar pandas UDF (Arrow batches, one value in, one
  out) for what no built-in does: canonical text of IPv4/IPv6 addresses.
* ``map_rows`` -- ``mapInPandas`` with a per-task setup step, turning each
  row into any number of rows.
* ``reduce_by_key`` -- user reduce code over all values of each key, run as a
  combiner inside each task and a final reduce over the per-task partials,
  so a hot key sends at most one partial per task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType, StringType


def canonical_ip_text(s: pd.Series) -> pd.Series:
    """Canonical address text (``::ffff:0a00:0001`` style IPv6 compressed,
    IPv4 dotted); None for values that are not addresses."""
    import ipaddress

    def one(v):
        if v is None:
            return None
        try:
            return str(ipaddress.ip_address(v))
        except ValueError:
            return None

    return s.map(one)


canonical_ip = pandas_udf(canonical_ip_text, StringType())


def ip_version_text(s: pd.Series) -> pd.Series:
    """4 or 6 for addresses, None otherwise."""
    import ipaddress

    def one(v):
        if v is None:
            return None
        try:
            return ipaddress.ip_address(v).version
        except ValueError:
            return None

    return s.map(one).astype("Int32")


ip_version = pandas_udf(ip_version_text, IntegerType())


def map_rows(
    df: DataFrame,
    setup: Callable[[], object],
    fn: Callable[[object, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``fn(state, batch) -> rows`` to every Arrow batch, where
    ``state = setup()`` runs once per task (e.g. compiled patterns, lookup
    tables) and may be reused for all of the task's batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup()
        for batch in batches:
            yield fn(state, batch)

    return df.mapInPandas(run, schema)


def query_parameters(df: DataFrame, url: str, keep: list[str]) -> DataFrame:
    """One row per query-string parameter of ``url`` (percent-decoded, blank
    values kept), beside the ``keep`` columns; URLs without parameters give
    no rows."""
    out_schema = ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields]
        + ["param string", "value string"]
    )

    def setup():
        from urllib.parse import parse_qsl

        return parse_qsl

    def expand(parse_qsl, batch: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for rec in batch.itertuples(index=False):
            u = getattr(rec, url)
            if not u or "?" not in u:
                continue
            base = {k: getattr(rec, k) for k in keep}
            for name, value in parse_qsl(u.split("?", 1)[1], keep_blank_values=True):
                rows.append({**base, "param": name, "value": value})
        return pd.DataFrame(rows, columns=keep + ["param", "value"])

    return map_rows(df.select(*dict.fromkeys(keep + [url])), setup, expand, out_schema)


#: Partial results that a task of ``reduce_by_key`` keeps before it sends them on.
KEYS_HELD = 500_000


def reduce_by_key(
    df: DataFrame,
    key: str,
    value: str,
    reduce_fn: Callable[[pd.Series], object],
    value_type: str,
) -> DataFrame:
    """``key, value``: ``reduce_fn`` over all values of each key.

    ``reduce_fn`` must be associative (its result may be reduced again with
    other results), as a combiner's must be.  Each task merges batches as they come
    and sends on what it has whenever ``KEYS_HELD`` keys have gathered.  The partial
    results are then sorted by key, so that the last step holds one batch and the
    key it ended with.
    """
    schema = f"{key} string, {value} {value_type}"

    def reduced(*parts: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(parts, ignore_index=True).groupby(key, sort=False, dropna=False)[value].agg(reduce_fn).reset_index()

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held = [reduced(*held, batch)] if len(batch) else held
            if held and len(held[0]) > KEYS_HELD:
                yield held.pop()
        yield from held

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last: list[pd.DataFrame] = []
        for batch in batches:
            if len(batch):
                merged = reduced(*last, batch)
                last = [merged.iloc[-1:]]
                yield merged.iloc[:-1]
        yield from last

    partial = df.select(F.col(key).cast("string"), value).mapInPandas(combine, schema)
    return partial.repartition(key).sortWithinPartitions(key).mapInPandas(final, schema)


def count_values(values: pd.Series) -> int:
    """Sum of partial counts (a reducer that is its own combiner)."""
    return int(values.sum())

