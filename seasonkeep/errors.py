"""Exceptions raised by seasonkeep jobs."""


class SeasonkeepError(Exception):
    """Base class for seasonkeep exceptions."""


class MalformedInputError(SeasonkeepError):
    """A malformed line or header was found while loading in strict mode."""


class MissingTableError(SeasonkeepError):
    """A required table has not been written by an upstream job."""


class ConstraintError(SeasonkeepError):
    """At least one not-null or uniqueness test failed."""


class DataAuditError(SeasonkeepError):
    """The feature table failed a data quality gate in the audit."""


class TrainingDataError(SeasonkeepError):
    """A model cannot be fitted on the given training data."""


class RegistryError(SeasonkeepError):
    """No model was found in the registry, or the model id is already registered."""
