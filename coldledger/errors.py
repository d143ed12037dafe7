"""Custom exceptions raised by coldledger jobs."""


class ColdLedgerError(Exception):
    """Base class for errors caused by the input data or the request."""


class InputError(ColdLedgerError):
    """A feed, reference file or manifest is missing or has errors that prevent a build."""


class InvariantViolation(ColdLedgerError):
    """A model failed an invariant check required for publishing."""


class ConcurrentRunError(ColdLedgerError):
    """Another job is writing to the same output folder."""


class TableNotFoundError(ColdLedgerError):
    """No committed run or batch has written the table."""


class MetricRequestError(ColdLedgerError):
    """A metric request failed; ``outcome`` is the error code reported to the caller."""

    outcome: str


class UnknownMetricError(MetricRequestError):
    """The metric is not defined in the catalogue."""

    outcome = "UNKNOWN_METRIC"


class UnsupportedMetricError(MetricRequestError):
    """The metric is defined, but the feeds lack the data needed to compute it."""

    outcome = "UNSUPPORTED_METRIC"


class InvalidParameterError(MetricRequestError):
    """The request has an invalid date, channel or limit."""

    outcome = "INVALID_PARAMETER"


class MetricsUnavailableError(MetricRequestError):
    """The latest run did not succeed, or did not build the tables the metric depends on."""

    outcome = "METRICS_UNAVAILABLE"


class MetricTimeoutError(MetricRequestError):
    """The request timed out and was cancelled."""

    outcome = "TIMED_OUT"
