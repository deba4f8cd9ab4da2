"""Column expressions that use only built-in Spark functions and run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as built-in Spark functions do."""
    return F.col(value) if isinstance(value, str) else value
