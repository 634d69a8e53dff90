"""One row per accident, and what can be read from accidents that persons' rows don't show."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rodostar import domain
from rodostar.functions import normalize_category, parse_decimal_comma, trim_blank
from rodostar.operators.cleanse import accepted_rows
from rodostar.session import STATES_MAX_ROWS, bounded_broadcast

# Raw columns that cleansing drops and the accident table needs.
RAW_CATEGORIES = ("tipo_acidente", "tipo_pista", "tracado_via", "uso_solo")
CARRIED = ("horario", "km", *RAW_CATEGORIES)

CONDITIONS = ("condicao_meteorologica", "fase_dia", *RAW_CATEGORIES)
COLUMNS = ("id", "data", "horario", "uf", "br", "km", "latitude", "longitude", *CONDITIONS, "causas", "pessoas", "mortos", "veiculos")

_CLOCK = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?\z"
# Rows of one accident that are numbered at once.
ROW_CHUNK = 4096
_NO_VALUE = ("", "na", domain.CATEGORY_PLACEHOLDER)


def clock_time(horario: Column) -> Column:
    """``HH:mm`` of a raw time written ``H:mm`` or ``H:mm:ss``; NULL when it is no time of day."""
    text = trim_blank(horario)
    hour, minute = (F.regexp_extract(text, _CLOCK, k) for k in (1, 2))
    return F.when(text.rlike(_CLOCK), F.concat(F.lpad(hour, 2, "0"), F.lit(":"), minute))


def is_fatal() -> Column:
    """Whether a cleaned person row records a death; never NULL."""
    return F.coalesce(F.lower(F.col("estado_fisico")).isin(*domain.FATAL_OUTCOMES), F.lit(False))


def _known(value: Column, *missing: str) -> Column:
    return F.when(~value.isin(*missing), value)


def _most_frequent(alike: DataFrame, columns: list[str]) -> DataFrame:
    """Per ``id`` the most frequent known value of each column, ties to the smallest, from rows that each stand for ``n``."""
    # Two steps keep the arrays short, however many rows of an accident are alike.
    chunks = alike.withColumn("_start", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"), F.lit(ROW_CHUNK))))
    single = chunks.withColumn("_row", F.explode(F.sequence("_start", F.least(F.col("_start") + ROW_CHUNK - 1, F.col("n")))))
    return single.groupBy("id").agg(*(F.mode(F.col(c), True).alias(c) for c in columns))


def accident_table(raw: DataFrame, states: DataFrame, stage: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """One row per accident with its time, place, conditions and causes, and its people and vehicles counted once.

    The feed repeats a person for every cause of an accident and may deliver a line
    twice.  People are told apart by their id or, without one, by vehicle, role,
    age, sex and outcome.  Where the rows of an accident disagree, the most
    frequent value counts, ties to the smallest; a position is one value.  Missing
    and impossible values never count, so a column is NULL where all rows lack it.

    With ``stage``, which writes a table and returns it (for example
    :func:`rodostar.session.materialize`), rows of an accident that agree are counted
    first, so only accidents whose rows disagree need a vote.  That suits the whole
    table; without it, columns that are not used later cost nothing.
    """
    line = [domain.SOURCE_FILE, domain.SOURCE_LINE]
    rows = accepted_rows(raw, keep=(*line, *CARRIED))
    known = bounded_broadcast(states.select(F.col("uf").alias("_uf")).distinct(), STATES_MAX_ROWS)

    cleaned = {c: normalize_category(F.col(c)) if c in RAW_CATEGORIES else F.col(c) for c in CONDITIONS}
    placed = (F.col("latitude") != 0) & (F.col("longitude") != 0)
    values = {
        "data": F.col("data_inversa"),
        "horario": clock_time(F.col("horario")),
        "uf": F.col("_uf"),
        "br": _known(F.col("br"), domain.ID_PLACEHOLDER),
        "km": parse_decimal_comma(F.col("km")),
        "_place": F.when(placed, F.struct("latitude", "longitude")),
        **{c: _known(value, *_NO_VALUE) for c, value in cleaned.items()},
    }
    described = rows.join(known, F.col("uf") == F.col("_uf"), "left").select("id", *line, *(v.alias(c) for c, v in values.items()))
    if stage:
        alike = stage(described.groupBy("id", *values).agg(F.countDistinct(F.struct(*line)).alias("n")), "alike_rows")
        versions = alike.groupBy("id").agg(F.count(F.lit(1)).alias("_versions"))
        told = alike.join(versions, "id")
        facts = told.where("_versions = 1").select("id", *values).union(_most_frequent(told.where("_versions > 1"), [*values]))
    else:
        facts = described.dropDuplicates(line).groupBy("id").agg(*(F.mode(F.col(c), True).alias(c) for c in values))

    # Lines delivered twice change none of the distinct values below.  These are found
    # before they are gathered or counted, so that no task holds all those of one accident.
    causes = rows.select("id", _known(F.col("causa_acidente"), *_NO_VALUE).alias("_cause")).distinct()
    causes = causes.groupBy("id").agg(F.array_sort(F.collect_set("_cause")).alias("causas"))
    unnamed = F.when(F.col("pesid") == domain.ID_PLACEHOLDER, F.struct("id_veiculo", "tipo_envolvido", "idade", "sexo", "estado_fisico"))
    person = rows.groupBy("id", "pesid", unnamed.alias("_unnamed")).agg(F.max(is_fatal()).alias("_dead"))
    people = person.groupBy("id").agg(F.count(F.lit(1)).alias("pessoas"), F.count_if("_dead").alias("mortos"))
    vehicles = rows.groupBy("id").agg(F.countDistinct(_known(F.col("id_veiculo"), domain.ID_PLACEHOLDER)).alias("veiculos"))
    return (
        facts.join(causes, "id", "left")
        .join(people, "id", "left")
        .join(vehicles, "id", "left")
        .withColumns({"latitude": F.col("_place.latitude"), "longitude": F.col("_place.longitude")})
        .select(*COLUMNS)
    )


def secondary_accidents(accidents: DataFrame, minutes: int = 120, reach_km: float = 2) -> DataFrame:
    """Accidents that happened within ``minutes`` after and ``reach_km`` of earlier ones on the same highway.

    Each comes with the number of accidents it follows and the latest of them (ties:
    the nearest, then the smallest id).

    Accidents meet in cells of time and highway.  Those of the same minute and
    kilometre are counted first, so a cell compares places and minutes, of which
    there are only so many, and not accidents.
    """
    clock = F.split("horario", ":")
    minute = F.unix_date("data").cast("long") * 1440 + clock[0].cast("int") * 60 + clock[1].cast("int")
    on_road = accidents.select("id", "uf", "br", "km", "mortos", minute.alias("minuto")).dropna(subset=["uf", "br", "km", "minuto"])
    spots = on_road.groupBy("uf", "br", "minuto", "km").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))

    # A little wider than the reach, since distances are rounded before they are compared.
    slot, stretch = F.floor(F.col("minuto") / minutes), F.floor(F.col("km") / (reach_km + 0.001))
    earlier = spots.select(
        "uf", "br", slot.alias("slot"), stretch.alias("stretch"), F.col("minuto").alias("then"), F.col("km").alias("there"), "n", "first_id"
    )
    later = spots.select("uf", "br", "minuto", "km", slot.alias("slot"), F.explode(F.sequence(stretch - 1, stretch + 1)).alias("stretch"))
    later = later.withColumn("slot", F.explode(F.array(F.col("slot") - 1, F.col("slot"))))
    ago, distance = F.col("minuto") - F.col("then"), F.abs(F.round(F.col("km") - F.col("there"), 3))
    followed = (
        later.join(earlier, ["uf", "br", "slot", "stretch"])
        .where((ago > 0) & (ago <= minutes) & (distance <= reach_km))
        .groupBy("uf", "br", "minuto", "km")
        .agg(F.sum("n").alias("anteriores"), F.min(F.struct(ago.alias("minutos"), distance.alias("distancia_km"), "first_id")).alias("last"))
    )
    return on_road.join(followed, ["uf", "br", "minuto", "km"]).select(
        "id", "uf", "br", "km", "mortos", "anteriores", F.col("last.first_id").alias("id_anterior"), "last.minutos", "last.distancia_km"
    )
