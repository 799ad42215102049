"""Define the ride document schema and build documents from the operational tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ridelake.operators.joins import nest_child
from ridelake.operators.sizing import inputs_fit_broadcast
from ridelake.sources.operational import Source

_BIKE_TYPE_SCHEMA = "array<struct<biketypeid: bigint, biketypedescription: string>>"
_BIKE_LOT_SCHEMA = f"array<struct<bikelotid: bigint, deliverydate: date, bike_type: {_BIKE_TYPE_SCHEMA}>>"
_VEHICLE_INFO_SCHEMA = f"array<struct<vehicleid: bigint, serialnumber: string, bike_lot: {_BIKE_LOT_SCHEMA}>>"

# Document schema as serialized in JSON, where timestamps are strings.
RIDE_FIELDS = {
    "rideid": "bigint",
    "startpoint": "string",
    "endpoint": "string",
    "starttime": "string",
    "endtime": "string",
}
DOCUMENT_SCHEMA = {**RIDE_FIELDS, "vehicle_info": _VEHICLE_INFO_SCHEMA}


def build_nested_documents(
    source: Source, repartition: Callable[[DataFrame], DataFrame] = lambda rides: rides
) -> DataFrame:
    """Build one document per ride, nesting its vehicle, bike lot and bike type.

    The small tables are nested first, so rides are joined only once. ``repartition`` may shuffle
    the rides and add a ``task`` column. If the vehicles can be broadcast, it runs before the join,
    while rows are still narrow. Otherwise it runs afterwards, since the join shuffles them too.
    """
    bike_types = source["bike_types"]
    lots = nest_child(
        source["bikelots"], bike_types, "biketypeid", "bike_type", row_id="bikelotid"
    )
    vehicles = source["vehicles"].drop("lastmaintenanceon")
    vehicles = nest_child(vehicles, lots, "bikelotid", "bike_lot", row_id="vehicleid")

    def nest_vehicles(rides: DataFrame) -> DataFrame:
        return nest_child(rides, vehicles, "vehicleid", "vehicle_info", row_id="rideid")

    rides = source["rides"].select(*RIDE_FIELDS, "vehicleid")
    return (
        nest_vehicles(repartition(rides))
        if inputs_fit_broadcast(vehicles)
        else repartition(nest_vehicles(rides))
    )
