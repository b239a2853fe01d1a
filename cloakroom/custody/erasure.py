"""Erase people who withdrew their consent from a published release."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.custody.feed import ChangeFeed
from cloakroom.custody.ledger import EntryKind, Ledger
from cloakroom.functions.names import ROW_ID, column, quoted, make_unique_name
from cloakroom.functions.values import to_text
from cloakroom.operators.bitmaps import RowIdSet
from cloakroom.operators.dictionaries import CODE
from cloakroom.operators.joins import balanced_join, prefilter_by_keys, null_safe_join
from cloakroom.plans.published import PublishedRelease
from cloakroom.plans.release import Release
from cloakroom.staging import stage, staging_scope


def find_withdrawn_people(requests_df: DataFrame, person_col: str) -> DataFrame:
    """Return the ids of people whose latest request is ``withdraw`` rather than ``consent``.

    Requests have a ``request_kind`` and are ordered by ``requested_at``, then ``request_id``.
    """
    latest_request_kind = F.max_by(
        "request_kind", F.struct("requested_at", "request_id")
    )
    return (
        requests_df.filter(F.col("request_kind").isin("withdraw", "consent"))
        .filter(column(person_col).isNotNull())
        .groupBy(column(person_col))
        .agg(latest_request_kind.alias("last_word"))
        .filter(F.col("last_word") == "withdraw")
        .drop("last_word")
    )


def erase_people(
    published: PublishedRelease,
    people_df: DataFrame,
    masked_cols: Sequence[str],
    feed: ChangeFeed | None = None,
) -> int:
    """Delete the given people from the output and mapping, and return the number of rows erased.

    ``people_df`` has a single column of original ids, named after one of ``masked_cols``. All other
    codes and row ids are unchanged, and deleted ones are never reused. The ledger stores a digest
    of each id so that later batches cannot reinsert these people.

    Pass ``feed`` if a change feed is merged into the release. The versions of the erased rows are
    then recorded too, so an older change that refers to another person cannot restore the records.
    """
    (field,) = people_df.schema
    if field.name not in masked_cols:
        raise ValueError(
            f"{field.name!r} is not masked, so the mapping cannot find its rows"
        )
    with staging_scope():
        people_df = stage(people_df.filter(column(field.name).isNotNull()).distinct())
        if published.within:
            return _erase_from_separate_releases(published, people_df)
        ledger = Ledger.open(published, masked_cols)
        release = published.read()
        row_keys_df = _find_row_keys(people_df, release)
        already_erased_col = make_unique_name("known", people_df.columns)
        flagged_df = ledger.flag(
            people_df, EntryKind.ERASED_PERSON, [field.name], already_erased_col
        )
        entries = {
            EntryKind.ERASED_PERSON: ledger.digests(
                flagged_df.filter(~F.col(already_erased_col)), field.name
            )
        }
        if feed:
            erased_df = RowIdSet.of(row_keys_df).pick(release.output)
            latest_version = to_text(
                F.max(column(feed.version)), erased_df.schema[feed.version].dataType
            )
            grouped_by_key = erased_df.groupBy(column(feed.key).alias(CODE))
            entries[EntryKind.ERASED_VERSION] = grouped_by_key.agg(
                latest_version.alias("version")
            )
        ledger.commit(entries, gone=row_keys_df)
        return row_keys_df.count()


def _erase_from_separate_releases(
    published: PublishedRelease, people_df: DataFrame
) -> int:
    """Rewrite both tables. Separate releases have no incremental loads, so they need no ledger."""
    published.recover()
    release = published.read()
    row_keys_df = _find_row_keys(people_df, release)
    if erased_count := row_keys_df.count():
        retained_dfs = (
            null_safe_join(df, row_keys_df, release.row_key, "left_anti")
            for df in release
        )
        published.write(Release(*retained_dfs))
    return erased_count


def _find_row_keys(people_df: DataFrame, release: Release) -> DataFrame:
    """Look up the row keys of the given people in the mapping."""
    (field,) = people_df.schema
    original_ids_df = people_df.select(
        to_text(column(field.name), field.dataType).alias("original_value")
    )
    cells_df = release.mapping.filter(F.col("column_name") == field.name)
    cells_df = prefilter_by_keys(cells_df, original_ids_df, ["original_value"])
    matched_df = balanced_join(
        cells_df, original_ids_df, ["original_value"], "left_semi"
    )
    return stage(matched_df.select(*map(quoted, release.row_key)))
