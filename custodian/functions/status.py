"""Status codes of the tracking contract."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from custodian import constants as K


def status_name(status: Column) -> Column:
    """Name of a status code 0-6; null for any other code."""
    names = F.array(*[F.lit(n) for n in K.STATUS_NAMES])
    return F.when(status.between(0, K.MAX_STATUS), F.get(names, status))


def is_delivered(status: Column) -> Column:
    return status.isin(*K.DELIVERED_STATUSES)
