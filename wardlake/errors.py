"""Exception types that let schedulers and operators distinguish failure modes."""


class EmptySourceError(ValueError):
    """The source is empty for a load that requires at least one row."""


class MissingColumnsError(ValueError):
    """A file or table is missing required columns."""


class TableConflictError(ValueError):
    """A write is incompatible with the table already registered under that name."""


class ReconciliationError(RuntimeError):
    """The output row counts do not reconcile with the input row count."""


class UnfinishedChangeError(RuntimeError):
    """A table cannot be read because a rewrite of its files is in progress or was interrupted."""


class RewrittenSourceError(RuntimeError):
    """A stream would reprocess rows because its source table was rewritten."""
