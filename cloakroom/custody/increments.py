"""Incrementally update a published release while preserving its existing codes and row ids.

New values get the next available codes, so after an increment codes no longer follow the sort order
of the original values. Both operations use the release's ledger: they are idempotent, never
reinsert an erased person, and reuse a value's code even after all its rows were deleted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.custody.feed import ChangeFeed
from cloakroom.custody.ledger import EntryKind, Ledger
from cloakroom.functions.draws import Seed
from cloakroom.functions.names import ROW_ID, column, quoted, make_unique_name
from cloakroom.functions.values import from_text, to_text
from cloakroom.operators.dictionaries import CODE
from cloakroom.operators.joins import balanced_join, stage_matching_rows, union_all
from cloakroom.operators.masking import CodedRows, attach_codes
from cloakroom.operators.numbering import number_rows, sort_rows
from cloakroom.plans.published import PublishedRelease
from cloakroom.plans.release import apply_row_rules, generalize_columns, build_release
from cloakroom.plans.spec import DeidSpec, Rule
from cloakroom.staging import snapshot, stage, staging_scope


def append_rows(
    published: PublishedRelease,
    df: DataFrame,
    spec: DeidSpec,
    key: str,
    seed: Seed | None = None,
) -> int:
    """Append rows whose ``key`` has never been in the release and return the number appended.

    Rows are deduplicated on ``key``, which must be a column without a rule. New row ids are assigned
    in key order. Rows of erased people are excluded. Existing files are not rewritten.
    """
    spec.check(df.schema)
    spec.require(key, Rule.NONE)
    with staging_scope():
        ledger = Ledger.open(published, spec.masked)
        new_rows = number_rows(sort_rows(_filter_new_rows(df, key, ledger), [key]))
        row_count = new_rows.count()
        if not row_count:
            return 0
        new_rows = new_rows.withColumn(ROW_ID, F.col(ROW_ID) + ledger.state.row_id)
        dictionaries = ledger.dictionaries(new_rows)
        increment = build_release(
            attach_codes(apply_row_rules(new_rows, spec, seed), dictionaries)
        )
        entries = {
            EntryKind.CODE: ledger.new_codes(dictionaries),
            EntryKind.APPENDED_KEY: ledger.digests(new_rows, key),
        }
        ledger.commit(entries, added=increment, new_row_ids=row_count)
    return row_count


def merge_changes(
    published: PublishedRelease,
    changes: DataFrame,
    spec: DeidSpec,
    feed: ChangeFeed,
    seed: Seed | None = None,
) -> None:
    """Apply the inserts, updates and deletes from a change feed to a release.

    A record's latest change is skipped if one of its published rows has a later version, or if this
    or a later change was already merged. Otherwise the record's rows are deleted and, unless the
    change is a delete or belongs to an erased person, replaced by a single row that reuses their
    lowest row id. The feed's key must be masked, and its version must be published unchanged.

    If dates are shifted, pass the release's ``seed`` so that an updated row keeps its offset.
    Otherwise each new offset would narrow down the true dates.
    """
    spec.check(changes.schema)
    spec.require(feed.key, Rule.MASK)
    spec.require(feed.version, Rule.NONE)
    if spec.shifted and seed is None:
        raise ValueError(
            "merging into a release with shifted dates needs that release's seed"
        )
    with staging_scope():
        ledger, changes = Ledger.open(published, spec.masked), snapshot(changes)
        dictionaries = ledger.dictionaries(changes)
        changes, remaining_spec = generalize_columns(changes, spec, exact=feed.columns)
        changes = _keep_columns(
            changes, [*published.output().columns, *feed.columns, *spec.shifted]
        )
        coded = attach_codes(feed.winners(changes), dictionaries)
        key_col = coded.codes[feed.key]
        erased_col = make_unique_name("is_erased", changes.columns)
        pending, replaced_ids = _compare_versions(
            stage(coded.rows), key_col, ledger, feed
        )

        flagged = ledger.flag(
            pending, EntryKind.ERASED_PERSON, ledger.state.erased_by, erased_col
        )
        upserts = flagged.filter(~column(feed.deleted) & ~F.col(erased_col))
        new_records = upserts.filter(F.col(ROW_ID).isNull()).drop(ROW_ID)
        inserts = number_rows(sort_rows(new_records, [key_col]))
        numbered = upserts.filter(F.col(ROW_ID).isNotNull()).unionByName(
            inserts.withColumn(ROW_ID, F.col(ROW_ID) + ledger.state.row_id)
        )
        increment = build_release(
            CodedRows(apply_row_rules(numbered, remaining_spec, seed), coded.codes)
        )
        applied = pending.select(
            F.col(key_col).alias(CODE),
            _column_as_text(pending, feed.version).alias("version"),
            _column_as_text(pending, feed.sequence).alias("sequence"),
        )
        entries = {
            EntryKind.CODE: ledger.new_codes(dictionaries),
            EntryKind.APPLIED_CHANGE: applied,
        }
        ledger.commit(entries, replaced_ids, increment, inserts.count())


def _keep_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select only the columns listed in ``names``, matching case-insensitively."""
    lowercase_names = {name.lower() for name in names}
    return df.select(
        [quoted(name) for name in df.columns if name.lower() in lowercase_names]
    )


def _filter_new_rows(df: DataFrame, key: str, ledger: Ledger) -> DataFrame:
    """Deduplicate on ``key``, excluding erased people and keys already published or appended."""
    validated = df.filter(
        F.assert_true(column(key).isNotNull(), f"{key} is null").isNull()
    )
    deduplicated = stage(validated.dropDuplicates([key]))
    seen_col, erased_col = (
        make_unique_name(base, df.columns) for base in ("seen", "erased")
    )
    flagged = ledger.flag(deduplicated, EntryKind.APPENDED_KEY, [key], seen_col)
    flagged = ledger.flag(
        flagged, EntryKind.ERASED_PERSON, ledger.state.erased_by, erased_col
    )
    candidates = flagged.filter(~F.col(seen_col) & ~F.col(erased_col)).drop(
        seen_col, erased_col
    )
    published_keys = ledger.published.output().select(column(key)).dropna()
    matched_keys = stage_matching_rows(published_keys, deduplicated, [key])
    return balanced_join(candidates, matched_keys, [key], "left_anti", find_hot=dict)


def _compare_versions(
    changes: DataFrame, key_col: str, ledger: Ledger, feed: ChangeFeed
) -> tuple[DataFrame, DataFrame]:
    """Return the non-stale changes with the row id each one reuses, and the row ids to delete."""
    version_type, sequence_type = (
        changes.schema[name].dataType for name in (feed.version, feed.sequence)
    )
    latest_col = make_unique_name("latest", changes.columns)

    def read_versions(kind: EntryKind) -> DataFrame:
        sort_key = _version_sort_key(
            from_text(F.col("version"), version_type),
            kind is EntryKind.APPLIED_CHANGE,
            from_text(F.col("sequence"), sequence_type),
        )
        return ledger.entries(kind).select(
            F.col(CODE).alias(key_col), sort_key.alias(latest_col)
        )

    existing = ledger.published.output().select(
        ROW_ID,
        column(feed.key).alias(key_col),
        _version_sort_key(
            column(feed.version), False, F.lit(None).cast(sequence_type)
        ).alias(latest_col),
    )
    versions = union_all(
        [
            existing,
            read_versions(EntryKind.APPLIED_CHANGE),
            read_versions(EntryKind.ERASED_VERSION),
        ]
    )
    matched = stage_matching_rows(versions, changes, [key_col])
    latest_versions = matched.groupBy(key_col).agg(
        F.min(ROW_ID).alias(ROW_ID), F.max(latest_col).alias(latest_col)
    )
    change_sort_key = _version_sort_key(
        column(feed.version), True, column(feed.sequence)
    )
    is_newer = F.col(latest_col).isNull() | (change_sort_key > F.col(latest_col))
    pending = stage(
        changes.join(latest_versions, key_col, "left").filter(is_newer).drop(latest_col)
    )
    replaced = balanced_join(matched, pending.select(key_col), [key_col], "left_semi")
    return pending, stage(replaced.select(ROW_ID).dropna())


def _version_sort_key(version: Column, is_change: bool, sequence: Column) -> Column:
    """Build a version sort key. A change sorts after a published row of the same version."""
    return F.struct(
        version.alias("version"),
        F.lit(is_change).alias("is_change"),
        sequence.alias("sequence"),
    )


def _column_as_text(df: DataFrame, name: str) -> Column:
    return to_text(column(name), df.schema[name].dataType)
