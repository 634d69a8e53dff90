"""What makes accidents deadly, and where and when: figures over the accident table."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rodostar.functions import pct_half_up

CIRCUMSTANCES = ("tipo_acidente", "tipo_pista", "tracado_via", "uso_solo", "fase_dia", "condicao_meteorologica")
COUNTS = ("acidentes", "acidentes_fatais")
ROAD = ("tipo_pista", "tracado_via", "uso_solo")


def _counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("acidentes"), F.count_if(F.col("mortos") > 0).alias("acidentes_fatais")]


def _factor(part: Column) -> Column:
    return F.substring_index(part, "=", 1)


def _combinations(parts: Column) -> Column:
    """All sets of up to three parts of different factors, the empty one included, each in the order of ``parts``."""

    def after(part: Column) -> Column:
        return F.filter(parts, lambda other: (other > part) & (_factor(other) != _factor(part)))

    single = F.transform(parts, lambda a: F.array(a))
    double = F.flatten(F.transform(parts, lambda a: F.transform(after(a), lambda b: F.array(a, b))))
    triple = F.flatten(
        F.transform(
            parts,
            lambda a: F.flatten(
                F.transform(
                    after(a), lambda b: F.transform(F.filter(after(b), lambda c: _factor(c) != _factor(a)), lambda c: F.array(a, b, c))
                )
            ),
        )
    )
    return F.concat(F.array(F.array().cast("array<string>")), single, double, triple)


def frequent_circumstances(accidents: DataFrame, stage: Callable[[DataFrame, str], DataFrame], min_share: float = 0.01) -> DataFrame:
    """Pairs and triples of circumstances that are deadlier together than any part of them.

    A combination holds values of different factors and at least ``min_share`` of
    all accidents.  Its share of fatal accidents must lie above that of all
    accidents, of each of its values and of each pair among them; shares are
    compared as fractions, so equal ones never count as above.

    A combination is only frequent if all its values are, so rare values go first,
    and accidents alike in the rest are counted before combinations are formed.
    ``stage`` writes a table and returns it (for example
    :func:`rodostar.session.materialize`).
    """
    parts = F.concat(
        F.transform("causas", lambda cause: F.concat(F.lit("causa_acidente="), cause)),
        F.array_compact(F.array(*(F.concat(F.lit(f"{c}="), F.col(c)) for c in CIRCUMSTANCES))),
    )
    alike = stage(accidents.select(F.array_sort(parts).alias("parts"), "mortos").groupBy("parts").agg(*_counts()), "alike_accidents")
    total = alike.agg(F.sum("acidentes")).first()[0] or 1
    sums = [F.sum(c).alias(c) for c in COUNTS]
    frequent = F.col("acidentes") / total >= min_share

    single = alike.select(F.explode("parts").alias("part"), "acidentes").groupBy("part").agg(F.sum("acidentes").alias("acidentes"))
    # One row; with so many parts in an accident, no more than that many times 1 / min_share values can be frequent.
    common = single.where(frequent).agg(F.collect_set("part").alias("common"))
    kept = alike.crossJoin(F.broadcast(common)).select(F.array_intersect("parts", "common").alias("parts"), *COUNTS)
    combined = kept.groupBy("parts").agg(*sums).select(F.explode(_combinations(F.col("parts"))).alias("parts"), *COUNTS)
    sets = stage(combined.groupBy("parts").agg(*sums).where(frequent), "combinations")

    whole = sets.where(F.size("parts") > 1).select(F.col("parts").alias("whole"), *(F.col(c).alias(f"_{c}") for c in COUNTS))
    within = whole.withColumn("parts", F.explode(F.filter(_combinations(F.col("whole")), lambda part: F.size(part) < F.size("whole"))))
    part_fatal, whole_fatal = (F.col(c).cast("decimal(19,0)") for c in ("acidentes_fatais", "_acidentes_fatais"))
    above = whole_fatal * F.col("acidentes") > part_fatal * F.col("_acidentes")
    share = F.max(F.when(F.size("parts") == 0, F.col("acidentes_fatais") / F.col("acidentes"))).alias("share")
    deadlier = within.join(sets, "parts").groupBy("whole", "_acidentes", "_acidentes_fatais").agg(F.bool_and(above).alias("above"), share)
    return deadlier.where("above").select(
        F.array_join("whole", " + ").alias("combinacao"),
        F.size("whole").alias("tamanho"),
        F.col("_acidentes").alias("acidentes"),
        F.col("_acidentes_fatais").alias("acidentes_fatais"),
        (F.col("_acidentes_fatais") / F.col("_acidentes") / F.col("share")).alias("risco_relativo"),
    )


def lethality_by_road_mix(accidents: DataFrame) -> DataFrame:
    """How much of each state's lethality its kinds of roads explain, and how much remains.

    ``fatais_esperados`` is what the state would have if its accidents were as
    deadly as the country's on the same kind of road.
    """
    per_class = accidents.where("uf IS NOT NULL").groupBy("uf", *ROAD).agg(*_counts())
    alike = Window.partitionBy(*ROAD)  # a row per state in each
    expected = F.col("acidentes") * F.sum("acidentes_fatais").over(alike) / F.sum("acidentes").over(alike)
    states = per_class.withColumn("expected", expected).groupBy("uf").agg(
        *(F.sum(c).alias(c) for c in COUNTS), F.sum("expected").alias("fatais_esperados")
    )
    country = Window.partitionBy()
    national = F.sum("acidentes_fatais").over(country) / F.sum("acidentes").over(country)
    return states.select(
        "uf",
        *COUNTS,
        "fatais_esperados",
        F.try_divide(F.col("fatais_esperados") / F.col("acidentes"), national).alias("efeito_vias"),
        F.try_divide("acidentes_fatais", "fatais_esperados").alias("efeito_restante"),
    )


def patrol_priorities(accidents: DataFrame, test_year: int = 2025, stretch_km: int = 10, shift_hours: int = 6) -> DataFrame:
    """Highway stretches and shifts of each state in the order of their past deaths, tested on a later year.

    ``cobertura_pct`` says which share of the state's fatal accidents of the test
    year a patrol of this and all better places would have been near.
    """
    hour, year = F.split("horario", ":")[0].cast("int"), F.year("data")
    placed = accidents.dropna(subset=["data", "horario", "uf", "br", "km"]).where("km >= 0")
    start, shift = F.floor(F.col("km") / stretch_km) * stretch_km, F.floor(hour / shift_hours) * shift_hours
    past, fatal = year < test_year, F.col("mortos") > 0
    slots = placed.groupBy("uf", "br", start.cast("bigint").alias("km_inicial"), shift.cast("int").alias("turno")).agg(
        F.count_if(past).alias("acidentes"), F.count_if(past & fatal).alias("acidentes_fatais"), F.count_if((year == test_year) & fatal).alias("fatais_teste")
    )
    known = slots.withColumn("_all", F.sum("fatais_teste").over(Window.partitionBy("uf"))).where("acidentes > 0")
    # A state's slots are its roads by tens of kilometres and shifts, however many accidents it has.
    ranked = Window.partitionBy("uf").orderBy(F.desc("acidentes_fatais"), F.desc("acidentes"), F.col("br").cast("decimal(38,0)"), "km_inicial", "turno")
    covered = F.sum("fatais_teste").over(ranked.rowsBetween(Window.unboundedPreceding, 0))
    return known.withColumns({"posicao": F.row_number().over(ranked).cast("bigint"), "cobertura_pct": F.try_divide(100 * covered, F.col("_all"))}).drop("_all")


def dashboard_conditions(star: DataFrame) -> DataFrame:
    """Accidents and their lethality by hour, by weather, by both and in all, over a slice of the star.

    The slice carries ``horario`` (``HH:mm`` or NULL) and ``condicao_meteorologica``.
    An accident whose rows disagree counts in each of its groups.
    """
    hour = F.split("horario", ":")[0].cast("int").alias("hora")
    per = star.groupBy("id_acidente_original", hour, F.col("condicao_meteorologica").alias("clima")).agg(F.max("is_fatal").alias("fatal"))

    def level(name: str, *keys: str) -> DataFrame:
        accident = F.col("id_acidente_original")
        counted = per.groupBy(*keys).agg(
            F.countDistinct(accident).alias("total_acidentes"), F.countDistinct(F.when(F.col("fatal") == 1, accident)).alias("acidentes_fatais")
        )
        rate = pct_half_up(F.col("acidentes_fatais"), F.col("total_acidentes"), 1)
        return counted.select(F.lit(name).alias("nivel"), *keys, "total_acidentes", "acidentes_fatais", F.coalesce(rate, F.lit(0.0)).alias("letalidade_pct"))

    total = level("total")
    levels = [level("hora", "hora"), level("clima", "clima"), level("hora e clima", "hora", "clima")]
    columns = ["nivel", "hora", "clima", "total_acidentes", "acidentes_fatais", "letalidade_pct"]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), levels, total).select(*columns)
