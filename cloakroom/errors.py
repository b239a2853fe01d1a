"""Exceptions raised during de-identification."""

from enum import StrEnum


class Fault(StrEnum):
    """Config validation error codes, listed in the order the checks run."""

    CONFIG_NAME = "CONFIG_NAME"
    CONFIG_NOT_FOUND = "CONFIG_NOT_FOUND"
    UNKNOWN_FIELD = "UNKNOWN_FIELD"
    INPUT_REQUIRED = "INPUT_REQUIRED"
    FIELD_TYPE = "FIELD_TYPE"
    CONFIG_ROWS = "CONFIG_ROWS"
    TABLE_NAME = "TABLE_NAME"
    RANGE_LENGTH = "RANGE_LENGTH"
    BUCKET_PAIRS = "BUCKET_PAIRS"
    BUCKET_WIDTH = "BUCKET_WIDTH"
    DUPLICATE_COLUMN = "DUPLICATE_COLUMN"
    TABLE_CLASH = "TABLE_CLASH"
    INPUT_NOT_FOUND = "INPUT_NOT_FOUND"
    RESERVED_COLUMN = "RESERVED_COLUMN"
    UNKNOWN_COLUMN = "UNKNOWN_COLUMN"
    SHIFT_TYPE = "SHIFT_TYPE"
    BUCKET_TYPE = "BUCKET_TYPE"
    MASK_TYPE = "MASK_TYPE"
    RANGE_SIZE = "RANGE_SIZE"
    DATABASE_NOT_FOUND = "DATABASE_NOT_FOUND"


class DeidConfigError(ValueError):
    """The config is invalid. Always raised before anything is written."""

    def __init__(self, code: Fault, detail: str):
        super().__init__(code, detail)
        self.code = code
        self.detail = detail

    def __str__(self) -> str:
        return f"{self.code}: {self.detail}"


class IncompleteReleaseError(RuntimeError):
    """The output and mapping tables are inconsistent because a job stopped between their writes."""
