"""Post-write checks that every sync runs on its output table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from driftmend.errors import VerificationError
from driftmend.frames import find_min_row
from driftmend.operators.checksums import table_checksums
from driftmend.operators.diff import compare_by_key
from driftmend.spec import DELETE, CompareSpec, TablePair


def verify_sync(
    pair: TablePair, spec: CompareSpec, excused: DataFrame | None = None
) -> None:
    """Raise ``VerificationError`` unless the target matches the source, with no duplicates.

    The keys in ``excused`` may differ. Checksums verify a correct target in one scan, without
    shuffling its rows; the key-level comparison runs only to find an example of a mismatch.
    """
    checksums = table_checksums(pair, spec, excused).first()
    if checksums.is_match:
        return
    if checksums.null_key_rows:
        raise VerificationError(
            f"{checksums.null_key_rows} row(s) have a null key column; repair_copy sets such aside"
        )
    mismatches = compare_by_key(pair, spec).filter(
        "op IS NOT NULL OR source_rows <> target_rows"
    )
    if excused is not None:
        mismatches = mismatches.join(excused, list(spec.keys), "left_anti")
    _raise_on_differences(mismatches, pair, spec)


def verify_deletes(pair: TablePair, spec: CompareSpec) -> None:
    """Raise ``VerificationError`` if the target contains a key that is not in the source."""
    _raise_on_differences(
        compare_by_key(pair, spec).filter(col("op") == DELETE), pair, spec
    )


def _raise_on_differences(
    mismatches: DataFrame, pair: TablePair, spec: CompareSpec
) -> None:
    if example := find_min_row(mismatches.select(*spec.keys, "op", "target_rows")):
        raise VerificationError(
            f"{pair.target_name} still differs, as in {example.asDict()}"
        )
