"""Shared logic for jobs that apply write requests: validation, quarantine and safe restarts."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tourledger.model.fields import Table
from tourledger.model.tables import WRITE_REQUESTS
from tourledger.operators.conform import get_max_key
from tourledger.operators.frames import run_concurrently
from tourledger.operators.lookups import anti_join
from tourledger.operators.requests import (
    INSERT,
    get_rejected_requests,
    filter_requests,
    validate_table_requests,
)
from tourledger.sources.files import materialize
from tourledger.sources.store import Store, read_table

QUARANTINE = "quarantined_requests"
# Requests already picked up by a job. Each batch has the same label as that job's writes.
PROCESSED_REQUESTS = "handled_requests"


def apply_once(
    store: Store,
    job_name: str,
    requests: DataFrame,
    output_tables: Sequence[str],
    apply_fn: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Call ``apply_fn`` with the requests that no job has processed yet and a batch label.

    ``apply_fn`` must record its requests in ``handled_requests`` before writing to the quarantine
    table and ``output_tables``, all under that label. A run interrupted between those writes is
    completed first, using exactly its original requests. If there are no new requests, the previous
    run's result is returned.
    """
    if PROCESSED_REQUESTS in store:
        requests = anti_join(requests, store[PROCESSED_REQUESTS], ["request_id"])
    if last_label := store.last_label(PROCESSED_REQUESTS, f"{job_name}-"):
        if requests.isEmpty():
            return apply_fn(
                store.read_batch(PROCESSED_REQUESTS, last_label), last_label
            )
        if not all(
            store.has_batch(name, last_label) for name in (QUARANTINE, *output_tables)
        ):
            apply_fn(store.read_batch(PROCESSED_REQUESTS, last_label), last_label)
    return apply_fn(requests, f"{job_name}-{uuid.uuid4().hex}")


def apply_pending(
    store: Store,
    table: Table,
    change_kinds: Sequence[str],
    apply_fn: Callable[["WriteBatch"], DataFrame],
    extra_output_tables: Sequence[str] = (),
) -> DataFrame:
    """Run ``apply_once`` on the store's write requests for the given table and change kinds."""
    return apply_once(
        store,
        "_".join([table.name, *change_kinds]).lower(),
        filter_requests(store[WRITE_REQUESTS.name], [table], *change_kinds),
        [table.name, *extra_output_tables],
        lambda requests, label: apply_fn(WriteBatch(store, table, requests, label)),
    )


@dataclass(frozen=True, eq=False)
class WriteBatch:
    """A batch of requests for one table, with the label that identifies its writes.

    Validation excludes the batch's own writes, so reruns are idempotent: they produce the same
    outcomes and no duplicate writes. ``is_pending`` means the requests come from the store's
    ``write_requests`` table and must be marked as processed.
    """

    store: Store
    table: Table
    requests: DataFrame
    label: str
    is_pending: bool = True

    @property
    def before(self) -> Store:
        """A view of the store that excludes this batch's writes."""
        return self.store.without(self.label)

    def stored_rows(self) -> DataFrame:
        """Read the target table as it was before this batch."""
        return read_table(self.before, self.table)

    def screen(self) -> DataFrame:
        """Return deduplicated, typed requests with rejection reasons, materialized for reuse."""
        return materialize(
            validate_table_requests(self.requests, self.table, self.before)
        )

    def last_key(self) -> int:
        """Return the maximum key across existing rows and insert requests."""
        requested_keys = filter_requests(self.requests, [self.table], INSERT).select(
            "record_id"
        )
        return get_max_key(self.before, self.table, requested_keys)

    def commit(
        self,
        write_fn: Callable[[str, DataFrame, str], DataFrame],
        df: DataFrame,
        checked_requests: DataFrame,
    ) -> DataFrame:
        """Write ``df`` using the given store method and quarantine the rejected requests."""
        if self.is_pending:
            self.store.append(PROCESSED_REQUESTS, self.requests, self.label)
        written_df, _ = run_concurrently(
            self.store.spark,
            [
                lambda: write_fn(self.table.name, df, self.label),
                lambda: self.store.append(
                    QUARANTINE, get_rejected_requests(checked_requests), self.label
                ),
            ],
        )
        return written_df
