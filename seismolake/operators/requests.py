"""Parse the raw string parameters of scheduled requests into date windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, least, trim, when

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"

# Validation regex and data type for each optional parameter.
_PARAMETERS = {
    "start_date": (_DATE, "date"),
    "end_date": (_DATE, "date"),
    "lookback_days": (r"[+-]?\d{1,5}", "int"),
    "min_magnitude": (r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)", "double"),
}


def _parse_parameter(name: str) -> tuple[Column, Column]:
    """Return a parameter's parsed value and whether it is valid (unset or well-formed)."""
    pattern, data_type = _PARAMETERS[name]
    text = trim(name)
    value = when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
    return value, text.isNull() | (text == "") | value.isNotNull()


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Resolve each request's ``status``, ``window_start``, ``window_end`` and ``min_magnitude``.

    The status is ``ok``, ``bad_parameter`` or ``bad_window``; the other three are null unless it is
    ``ok``. As in ``DateWindow.resolve``, the end defaults to the request date, and the start
    defaults to ``lookback_days`` (default 1) before the request date.
    """
    values, valid_flags = zip(*map(_parse_parameter, _PARAMETERS))
    parsed = requests.select(
        "request_id",
        "requested_on",
        *(value.alias(name) for name, value in zip(_PARAMETERS, values)),
        least(*valid_flags).alias("well_formed"),
    )
    start = "nvl(start_date, date_sub(requested_on, nvl(lookback_days, 1)))"
    end = "nvl(end_date, requested_on)"
    status = (
        f"if(well_formed, if({end} < {start}, 'bad_window', 'ok'), 'bad_parameter')"
    )
    return parsed.withColumn("status", expr(status)).selectExpr(
        "request_id",
        "status",
        f"if(status = 'ok', {start}, NULL) AS window_start",
        f"if(status = 'ok', {end}, NULL) AS window_end",
        "if(status = 'ok', min_magnitude, NULL) AS min_magnitude",
    )
