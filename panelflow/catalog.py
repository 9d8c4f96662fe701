"""The series catalog and the panel schema derived from it.

A catalog is the ordered list of series a panel publishes: for each, the endpoint code that
payloads and observations carry and the column it becomes in the wide panel. Its order is the
order of the measure columns after the date. The catalog is configuration, a few dozen rows
at most, so it is read once to the driver (behind a size check) and turned into literal
expressions; no join against it is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_COL = "fecha"
VALUE_COL = "valor"
PANEL_KEY = "panel_id"

# The 18 series of the daily central-bank job, in panel column order: (endpoint code, column).
DEFAULT_SERIES = (
    ("usd_of", "dolar_oficial"),
    ("usd", "dolar_paralelo"),
    ("var_usd_vs_usd_of", "brecha_dolar_oficial_paralelo"),
    ("base", "base_monetaria"),
    ("reservas", "reservas_internacionales"),
    ("base_div_res", "base_monetaria_dividida_reservas"),
    ("circulacion_monetaria", "circulacion_monetaria"),
    ("depositos", "depositos"),
    ("cuentas_corrientes", "cuentas_corrientes"),
    ("tasa_adelantos_cuenta_corriente", "tasa_adelantos_cuenta_corriente"),
    ("cajas_ahorro", "cajas_ahorro"),
    ("plazo_fijo", "plazos_fijos"),
    ("tasa_depositos_30_dias", "tasa_depositos_30_dias"),
    ("prestamos", "prestamos"),
    ("tasa_prestamos_personales", "tasa_prestamos_personales"),
    ("porc_prestamos_vs_depositos", "porc_prestamos_vs_depositos"),
    ("merval", "merval"),
    ("merval_usd", "merval_usd"),
)

MAX_SERIES = 1000


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_array(values: tuple[str, ...]) -> str:
    """A literal string array, parsed once instead of built from one call per element."""
    return "array(" + ", ".join(_sql_string(v) for v in values) + ")"


@dataclass(frozen=True)
class SeriesCatalog:
    """Ordered series: ``codes[i]`` lands as column ``names[i]`` at position ``i``."""

    codes: tuple[str, ...]
    names: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.codes) != len(self.names) or not self.codes:
            raise ValueError("a catalog needs one column name per code, and at least one series")
        if len(set(self.codes)) != len(self.codes) or len(set(self.names)) != len(self.names):
            raise ValueError("catalog codes and column names must be unique")

    @classmethod
    def default(cls) -> "SeriesCatalog":
        return cls(tuple(c for c, _ in DEFAULT_SERIES), tuple(n for _, n in DEFAULT_SERIES))

    @classmethod
    def of(cls, names: list[str] | tuple[str, ...]) -> "SeriesCatalog":
        """A catalog whose codes are the column names themselves."""
        return cls(tuple(names), tuple(names))

    @classmethod
    def from_df(cls, df: DataFrame, code_col: str = "code", name_col: str = "series",
                position_col: str = "position") -> "SeriesCatalog":
        """Read a catalog table ``(position, code, series)``, ordered by position."""
        rows = (df.select(position_col, code_col, name_col)
                .orderBy(position_col).limit(MAX_SERIES + 1).collect())
        if len(rows) > MAX_SERIES:
            raise ValueError(f"catalog has more than {MAX_SERIES} series")
        positions = [r[0] for r in rows]
        if positions != list(range(len(rows))):
            raise ValueError(f"catalog positions must run 0..n-1, got {positions}")
        return cls(tuple(r[1] for r in rows), tuple(r[2] for r in rows))

    @property
    def size(self) -> int:
        return len(self.codes)

    def position_of(self, code: Column) -> Column:
        """Catalog position of an exact (case-sensitive, untrimmed) code; null if unknown."""
        found = F.array_position(F.expr(_sql_array(self.codes)), code)
        return F.when(found > 0, (found - 1).cast("int"))

    def name_of(self, position: Column) -> Column:
        """Column name for a position."""
        return F.when(position.isNotNull(),
                      F.element_at(F.expr(_sql_array(self.names)), position + F.lit(1)))

    def knows(self, code: Column) -> Column:
        return code.isin(list(self.codes))

    def as_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(i, c, n) for i, (c, n) in enumerate(zip(self.codes, self.names))],
            "position int, code string, series string")

    def panel_schema(self, keys: tuple[str, ...] = (PANEL_KEY,),
                     key_types: tuple[T.DataType, ...] | None = None) -> T.StructType:
        """Keys, the date, then one nullable 8-byte float per series, in catalog order."""
        key_types = key_types or tuple(T.LongType() for _ in keys)
        fields = [T.StructField(k, t, True) for k, t in zip(keys, key_types)]
        fields.append(T.StructField(DATE_COL, T.DateType(), True))
        fields += [T.StructField(n, T.DoubleType(), True) for n in self.names]
        return T.StructType(fields)

    def panel_columns(self, keys: tuple[str, ...] = (PANEL_KEY,)) -> list[str]:
        return [*keys, DATE_COL, *self.names]


def load_catalog(spark: SparkSession, base: str) -> SeriesCatalog:
    from panelflow.tables import read_table

    return SeriesCatalog.from_df(read_table(spark, base, "series_catalog"))
