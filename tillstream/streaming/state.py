"""Read streaming aggregation state from a checkpoint."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.schemas import record
from tillstream.storage.files import SharedPath


def read_aggregation_state(
    checkpoint: SharedPath, aggregates: Mapping[str, str]
) -> DataFrame:
    """Return the grouping keys and ``aggregates`` as of the last committed batch.

    Spark names state fields only by their aggregate function, so ``aggregates`` maps each output
    column to its function, in query order. Raises ``ValueError`` if the state schema differs.
    """
    state_df = checkpoint.spark.read.load(str(checkpoint), "statestore")
    value_fields = state_df.schema["value"].dataType.fields
    num_key_fields = len(value_fields) - len(aggregates)
    if [field.name for field in value_fields[num_key_fields:]] != list(
        aggregates.values()
    ):
        raise ValueError(
            f"{checkpoint} does not hold the aggregates {dict(aggregates)}"
        )
    field_names = [*(f"key_{i}" for i in range(num_key_fields)), *aggregates]
    value_struct = col("value").cast(
        record(**{name: f.dataType for name, f in zip(field_names, value_fields)})
    )
    return state_df.select(
        "key.*", *[value_struct[name].alias(name) for name in aggregates]
    )
