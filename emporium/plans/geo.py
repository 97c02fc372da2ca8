"""Geography: zip-prefix centroids, customer-to-seller distances and freight by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import EARTH_RADIUS_KM, exact_mean, great_circle_km

# Distance bands in km: (label, lower bound inclusive, upper bound exclusive or None).
DISTANCE_BANDS = (
    ("0-100", 0.0, 100.0),
    ("100-500", 100.0, 500.0),
    ("500-1000", 500.0, 1000.0),
    ("1000-2000", 1000.0, 2000.0),
    ("2000+", 2000.0, None),
)


def zip_prefix_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean coordinate of the distinct observations of every zip prefix."""
    return (
        geolocation.distinct()
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.avg("geolocation_lat").alias("lat"),
            F.avg("geolocation_lng").alias("lng"),
        )
    )


def order_line_distance(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Great-circle km between customer and seller prefixes for every known order line.

    One row per line and distinct (customer prefix, seller prefix) pair where
    both prefixes have a centroid. The centroid table has one row per prefix,
    a set bounded by the postal system, and adaptive execution broadcasts it
    when it is small.
    """
    lines = items.select("order_id", "order_item_id", "seller_id", "price", "freight_value").distinct()
    order_customer = orders.select("order_id", "customer_id").distinct()
    customer_prefix = customers.select("customer_id", "customer_zip_code_prefix").distinct()
    seller_prefix = sellers.select("seller_id", "seller_zip_code_prefix").distinct()
    c_geo = centroids.select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"), F.col("lat").alias("_clat"), F.col("lng").alias("_clng")
    )
    s_geo = centroids.select(
        F.col("zip_code_prefix").alias("seller_zip_code_prefix"), F.col("lat").alias("_slat"), F.col("lng").alias("_slng")
    )
    joined = (
        lines.join(order_customer, "order_id")
        .join(customer_prefix, "customer_id")
        .join(c_geo, "customer_zip_code_prefix")
        .join(seller_prefix, "seller_id")
        .join(s_geo, "seller_zip_code_prefix")
    )
    return joined.select(
        "order_id",
        "order_item_id",
        "customer_zip_code_prefix",
        "seller_zip_code_prefix",
        great_circle_km(F.col("_clat"), F.col("_clng"), F.col("_slat"), F.col("_slng")).alias("distance_km"),
        "price",
        "freight_value",
    ).distinct()


def distance_band(distance: str = "distance_km"):
    """The DISTANCE_BANDS label of a distance."""
    expr = None
    for label, low, high in DISTANCE_BANDS:
        cond = F.col(distance) >= low if high is None else (F.col(distance) >= low) & (F.col(distance) < high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def freight_by_distance_band(line_distances: DataFrame) -> DataFrame:
    """Lines, mean freight, mean price and freight share per distance band."""
    return (
        line_distances.groupBy(distance_band().alias("band"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            exact_mean("freight_value").alias("avg_freight"),
            exact_mean("price").alias("avg_price"),
            F.try_divide(F.sum("freight_value").cast("double"), F.sum("price").cast("double")).alias("freight_share"),
        )
    )


def _cells(point: str, size_km: float):
    """The cell of a grid of cubes around the globe that a point (lat, lng in degrees) lies in, as an array of three numbers."""
    lat, lng = F.radians(f"{point}_lat"), F.radians(f"{point}_lng")
    place = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return F.array(*[F.floor(c * EARTH_RADIUS_KM / size_km).cast("int") for c in place])


def sellers_near_customers(customers: DataFrame, sellers: DataFrame, centroids: DataFrame, max_km: float = 50.0) -> DataFrame:
    """The sellers within ``max_km`` of each customer zip prefix, by the centroids of both prefixes.

    Centroids are put into cubes as wide as the distance, in space rather than
    on a map, so poles and the 180th meridian need no care. Prefixes that are
    close enough lie in the same or neighbouring cubes, and only those meet.
    Prefixes without a centroid are left out.
    """
    def placed(prefixes: DataFrame, name: str) -> DataFrame:
        at = centroids.select(F.col("zip_code_prefix").alias(name), F.col("lat").alias(f"{name}_lat"), F.col("lng").alias(f"{name}_lng"))
        return prefixes.distinct().join(at, name).withColumn("cell", _cells(name, max_km))

    buyers = placed(customers.select(F.col("customer_zip_code_prefix").alias("buyer")), "buyer")
    shops = placed(sellers.select(F.col("seller_zip_code_prefix").alias("shop")), "shop")
    steps = F.array(*[F.array(*map(F.lit, (x, y, z))) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    around = shops.withColumn("step", F.explode(steps)).withColumn("cell", F.zip_with("cell", "step", lambda a, b: a + b))
    distance = great_circle_km(*map(F.col, ("buyer_lat", "buyer_lng", "shop_lat", "shop_lng")))
    near = buyers.join(around, "cell").select("buyer", "shop", F.when(F.col("buyer") == F.col("shop"), 0.0).otherwise(distance).alias("distance_km"))
    shops_of = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("shop")).distinct()
    return near.where(F.col("distance_km") <= max_km).join(shops_of, "shop").select(F.col("buyer").alias("customer_zip_code_prefix"), "seller_id", "distance_km")
