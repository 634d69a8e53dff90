"""Circumstances of accidents: time, weather, causes, road stretches and holidays.

The star schema carries neither the time of day nor the weather, cause or
kilometre, so those figures read the accepted person rows, with raw columns
carried along where cleansing drops them.  Holidays only need the star's dates.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

from dateutil.easter import easter
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rodostar import domain
from rodostar.functions import normalize_category, parse_decimal_comma, pct_half_up, trim_blank
from rodostar.operators import sql_parts as _sql

# Time of day as the feed writes it: HH:mm or HH:mm:ss.
_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$"


def hour_of_day(horario) -> F.Column:
    """Hour 0-23 of a raw ``HH:mm:ss`` text; NULL when the text is not a time."""
    t = trim_blank(horario)
    return F.when(t.rlike(_TIME), F.substring(t, 1, 2).cast("int"))


def accidents_by_hour(accepted_with_time: DataFrame) -> DataFrame:
    """Distinct accidents, person rows and fatal rows per hour of day (NULL hour for bad times).

    Input: accepted rows carrying the raw ``horario`` column.  Distinct
    accidents are counted per (hour, accident) first, so a busy hour is
    combined map-side.
    """
    fatal = F.lower(F.col("estado_fisico")).isin(*domain.FATAL_OUTCOMES)
    per = accepted_with_time.groupBy(hour_of_day(F.col("horario")).alias("hora"), "id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(fatal).alias("_fatal")
    )
    return (
        per.groupBy("hora")
        .agg(
            F.count(F.lit(1)).alias("total_acidentes"),
            F.sum("_rows").cast("bigint").alias("registros"),
            F.sum("_fatal").cast("bigint").alias("registros_fatais"),
        )
        .withColumn("percentual_fatal", pct_half_up(F.col("registros_fatais"), F.col("registros"), 2))
        .orderBy(F.asc_nulls_last("hora"))
    )


def lethality_by_weather(accepted: DataFrame) -> DataFrame:
    """Person rows, fatal rows and per-person lethality per cleaned weather condition."""
    fatal = F.lower(F.col("estado_fisico")).isin(*domain.FATAL_OUTCOMES)
    return (
        accepted.groupBy("condicao_meteorologica")
        .agg(F.count(F.lit(1)).alias("envolvidos"), F.count_if(fatal).alias("fatais"))
        .withColumn("letalidade_pct", pct_half_up(F.col("fatais"), F.col("envolvidos"), 2))
        .orderBy(F.desc("letalidade_pct"), "condicao_meteorologica")
    )


# What may make an accident severe; the raw columns are cleaned here like the cause.
RAW_FACTORS = ("tipo_acidente", "tipo_pista", "tracado_via", "uso_solo")
FACTORS = ("causa_acidente", *RAW_FACTORS, "fase_dia", "condicao_meteorologica")


def _is_fatal() -> Column:
    return F.lower(F.col("estado_fisico")).isin(*domain.FATAL_OUTCOMES)


def severity_factors(accepted: DataFrame) -> DataFrame:
    """Accidents, fatal accidents and relative risk for every value of every factor.

    Takes accepted rows carrying the raw ``RAW_FACTORS``.  An accident counts once
    under each value that one of its rows holds.  ``risco_relativo`` compares its
    fatal share with that of all accidents without the value.
    """
    factors = F.array(
        *(
            F.struct(F.lit(c).alias("fator"), (normalize_category(F.col(c)) if c in RAW_FACTORS else F.col(c)).alias("valor"))
            for c in FACTORS
        )
    )
    accidents = accepted.groupBy("id").agg(F.coalesce(F.max(_is_fatal()), F.lit(False)).alias("fatal"))
    held = accepted.select("id", F.explode(factors).alias("f")).select("id", "f.fator", "f.valor").distinct()
    counts = held.join(accidents, "id").groupBy("fator", "valor").agg(
        F.count(F.lit(1)).alias("acidentes"), F.count_if("fatal").alias("acidentes_fatais")
    )
    everywhere = accidents.agg(F.count(F.lit(1)).alias("_all"), F.count_if("fatal").alias("_fatal"))  # one row
    rate = F.col("acidentes_fatais") / F.col("acidentes")
    rate_without = F.try_divide(F.col("_fatal") - F.col("acidentes_fatais"), F.col("_all") - F.col("acidentes"))
    return counts.crossJoin(F.broadcast(everywhere)).select(
        "fator",
        "valor",
        "acidentes",
        "acidentes_fatais",
        pct_half_up(F.col("acidentes_fatais"), F.col("acidentes"), 2).alias("letalidade_pct"),
        F.try_divide(rate, rate_without).alias("risco_relativo"),
    )


ODDS_FACTORS = ("tipo_envolvido", "causa_acidente", "condicao_meteorologica", "fase_dia", "tipo_pista", "tracado_via")


def adjusted_fatality_odds(
    accepted: DataFrame, penalty: float = 0.0005, stage: Callable[[DataFrame, str], DataFrame] | None = None
) -> DataFrame:
    """How much each value of each factor multiplies a person's odds of death, the other factors being equal.

    Takes accepted rows carrying the raw ``RAW_FACTORS`` among ``ODDS_FACTORS``.  The odds
    come from one logistic regression with a weight for every value, whose squares
    are penalised.  Rows alike in all factors are counted first, so the
    regression works on combinations of values instead of persons; ``stage``, when
    given, writes them once for all of its passes.
    """
    spark = accepted.sparkSession
    values = [(normalize_category(F.col(c)) if c in RAW_FACTORS else F.col(c)).alias(c) for c in ODDS_FACTORS]
    fatal = F.coalesce(_is_fatal(), F.lit(False)).cast("double").alias("fatal")
    alike = accepted.groupBy(*values, fatal).agg(F.count(F.lit(1)).alias("registros"))
    terms = F.array(*(F.concat(F.lit(f"{c}="), F.col(c)) for c in ODDS_FACTORS))
    alike = alike.select(terms.alias("terms"), "fatal", "registros")
    alike = stage(alike, "alike_persons") if stage else alike

    odds = []
    if not alike.isEmpty():
        values = alike.select(F.explode("terms")).distinct().count()  # the vectorizer would keep only so many by default
        vectors = CountVectorizer(inputCol="terms", outputCol="features", binary=True, vocabSize=values).fit(alike)
        # Spark halves the penalty on squared weights.
        regression = LogisticRegression(
            labelCol="fatal", weightCol="registros", regParam=2 * penalty, standardization=False, tol=1e-9, maxIter=500
        ).fit(vectors.transform(alike))
        odds = [(term, math.exp(w)) for term, w in zip(vectors.vocabulary, regression.coefficients.toArray().tolist())]
    ratios = spark.createDataFrame(odds, "term string, razao_chances double")  # one row per value of a factor
    counts = alike.select(F.explode("terms").alias("term"), "fatal", "registros").groupBy("term").agg(
        F.sum("registros").alias("registros"), F.sum(F.when(F.col("fatal") == 1, F.col("registros")).otherwise(0)).alias("fatais")
    )
    return counts.join(ratios, "term").select(
        F.substring_index("term", "=", 1).alias("fator"),
        F.expr("substring(term, instr(term, '=') + 1)").alias("valor"),
        "registros",
        "fatais",
        "razao_chances",
    )


def road_hotspots(accepted_with_km: DataFrame, stretch_km: int = 10) -> DataFrame:
    """Accidents per stretch of highway, with its mean position and its rank by accidents.

    Takes accepted rows carrying the raw ``km``.  Rows without a highway or with a
    missing or negative kilometre are left out.  Ranks are summed over the distinct
    accident counts, of which there are few, so no task sorts all stretches.
    """
    km = parse_decimal_comma(F.col("km"))
    placed = (F.col("latitude") != 0) & (F.col("longitude") != 0)
    start = F.floor(km) - F.pmod(F.floor(km), F.lit(stretch_km))
    per_accident = (
        accepted_with_km.where((F.col("br") != domain.ID_PLACEHOLDER) & (km >= 0))
        .groupBy("uf", "br", start.cast("bigint").alias("km_inicial"), "id")
        .agg(
            F.max(_is_fatal()).alias("fatal"),
            F.sum(F.when(placed, F.col("latitude"))).alias("lat"),
            F.sum(F.when(placed, F.col("longitude"))).alias("lon"),
            F.count_if(placed).alias("placed"),
        )
    )
    stretches = per_accident.groupBy("uf", "br", "km_inicial").agg(
        F.count(F.lit(1)).alias("acidentes"),
        F.count_if("fatal").alias("acidentes_fatais"),
        F.try_divide(F.sum("lat"), F.sum("placed")).alias("latitude"),
        F.try_divide(F.sum("lon"), F.sum("placed")).alias("longitude"),
    )
    above = Window.orderBy(F.desc("acidentes")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        stretches.groupBy("acidentes")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("acidentes", (1 + F.coalesce(F.sum("n").over(above), F.lit(0))).alias("posicao"))
    )
    return stretches.join(ranks, "acidentes").select(
        "uf", "br", "km_inicial", "acidentes", "acidentes_fatais", "latitude", "longitude", "posicao"
    )


# National holidays: month and day, or days from Easter Sunday.
FIXED_HOLIDAYS = {
    "Ano Novo": (1, 1),
    "Tiradentes": (4, 21),
    "Trabalho": (5, 1),
    "Independência": (9, 7),
    "Aparecida": (10, 12),
    "Finados": (11, 2),
    "República": (11, 15),
    "Natal": (12, 25),
}
EASTER_HOLIDAYS = {"Carnaval": -47, "Sexta-feira Santa": -2}
ORDINARY_DAY = "Dia comum"


def holiday_days(first_year: int, last_year: int) -> list[tuple[dt.date, str]]:
    """Every holiday of these years with the day before and the day after."""
    days = []
    for year in range(first_year, last_year + 1):
        holidays = {name: dt.date(year, month, day) for name, (month, day) in FIXED_HOLIDAYS.items()}
        holidays |= {name: easter(year) + dt.timedelta(offset) for name, offset in EASTER_HOLIDAYS.items()}
        days += [(day + dt.timedelta(off), name) for name, day in holidays.items() for off in (-1, 0, 1)]
    return days


def holiday_periods(star: DataFrame, calendar: DataFrame) -> DataFrame:
    """Accidents around each national holiday, all years together, next to ordinary days.

    Periods without days or accidents keep their row.
    """
    spark = star.sparkSession
    # Three days a holiday and year; the year after the last owns its New Year's Eve.
    days = F.broadcast(
        spark.createDataFrame(holiday_days(domain.CALENDAR_START.year, domain.CALENDAR_END.year + 1), "id_data date, periodo string")
    )
    names = spark.createDataFrame([(n,) for n in (*FIXED_HOLIDAYS, *EASTER_HOLIDAYS, ORDINARY_DAY)], "periodo string")
    period = F.coalesce("periodo", F.lit(ORDINARY_DAY)).alias("periodo")
    lengths = calendar.join(days, "id_data", "left").groupBy(period).agg(F.count(F.lit(1)).alias("dias"))
    per_accident = star.join(days, "id_data", "left").groupBy(period, "id_acidente_original").agg(F.max("is_fatal").alias("fatal"))
    counts = per_accident.groupBy("periodo").agg(
        F.count(F.lit(1)).alias("total_acidentes"), F.sum("fatal").cast("bigint").alias("acidentes_fatais")
    )
    filled = names.join(lengths, "periodo", "left").join(counts, "periodo", "left").fillna(0)
    return filled.select(
        "periodo",
        "dias",
        "total_acidentes",
        "acidentes_fatais",
        F.try_divide("total_acidentes", "dias").alias("acidentes_por_dia"),
        F.coalesce(pct_half_up(F.col("acidentes_fatais"), F.col("total_acidentes"), 1), F.lit(0.0)).alias("letalidade_pct"),
    )


# --- SQL restatements (DuckDB) ---------------------------------------------

ACCIDENTS_BY_HOUR_SQL = f"""
WITH c AS ({_sql.CLEANED_SELECT.replace('  arquivo, num_linha', '  arquivo, num_linha, horario')}),
a AS (SELECT * FROM c WHERE id IS NOT NULL AND data_inversa IS NOT NULL),
p AS (
  SELECT CASE WHEN regexp_full_match({_sql.trim_sql('horario')}, '{_TIME[1:-1]}')
              THEN CAST(substr({_sql.trim_sql('horario')}, 1, 2) AS INTEGER) END AS hora,
         id, count(*) AS r, count(*) FILTER (WHERE lower(estado_fisico) IN ('morto', 'óbito', 'obito')) AS f
  FROM a GROUP BY 1, 2
)
SELECT hora, count(*) AS total_acidentes, CAST(sum(r) AS BIGINT) AS registros, CAST(sum(f) AS BIGINT) AS registros_fatais,
       {_sql.pct_sql('sum(f)', 'sum(r)', 2)} AS percentual_fatal
FROM p GROUP BY hora ORDER BY hora NULLS LAST
"""

LETHALITY_BY_WEATHER_SQL = f"""
WITH c AS ({_sql.CLEANED_SELECT}),
a AS (SELECT * FROM c WHERE id IS NOT NULL AND data_inversa IS NOT NULL)
SELECT condicao_meteorologica, count(*) AS envolvidos,
       count(*) FILTER (WHERE lower(estado_fisico) IN ('morto', 'óbito', 'obito')) AS fatais,
       {_sql.pct_sql("count(*) FILTER (WHERE lower(estado_fisico) IN ('morto', 'óbito', 'obito'))", 'count(*)', 2)} AS letalidade_pct
FROM a GROUP BY condicao_meteorologica ORDER BY letalidade_pct DESC, condicao_meteorologica
"""
