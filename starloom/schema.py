"""Table schemas: columns, types and the constraints that the Spark catalog does not enforce."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit


def quoted(*names: str) -> str:
    """Build a qualified Spark SQL identifier, quoting each part so it cannot be parsed as SQL syntax."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


@dataclass(frozen=True)
class Field:
    """A column definition. ``type`` is any Spark SQL type; ``max_length`` limits string length in code points."""

    name: str
    type: str
    nullable: bool = True
    max_length: int | None = None


def optional(**types: str) -> tuple[Field, ...]:
    """Create nullable fields from ``name=type`` arguments."""
    return tuple(Field(name, type_) for name, type_ in types.items())


def required(**types: str) -> tuple[Field, ...]:
    """Create non-nullable fields from ``name=type`` arguments."""
    return tuple(Field(name, type_, nullable=False) for name, type_ in types.items())


def varchar(**lengths: int) -> tuple[Field, ...]:
    """Create non-nullable string fields from ``name=max_length`` arguments."""
    return tuple(
        Field(name, "string", nullable=False, max_length=limit)
        for name, limit in lengths.items()
    )


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: ``column`` references ``parent_column`` of the ``parent`` table."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. ``partition_by`` lists its integer partition columns."""

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if len({column.lower() for column in self.columns}) < len(self.fields):
            raise ValueError(f"{self.name} declares a column twice: {self.columns}")
        referenced_cols = {
            self.primary_key,
            *self.partition_by,
            *(key.column for key in self.foreign_keys),
        }
        if missing_cols := referenced_cols - {None, *self.columns}:
            raise ValueError(f"{self.name} has no column {sorted(missing_cols)}")

    @classmethod
    def like(cls, name: str, df: DataFrame) -> TableSpec:
        """Create a spec with the schema of ``df`` and no constraints."""
        return cls(name, optional(**dict(df.dtypes)))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{quoted(field.name)} {field.type}" for field in self.fields)

    def with_fields(self, **types: str) -> TableSpec:
        """Return a copy of this spec with the given nullable columns appended."""
        return replace(self, fields=self.fields + optional(**types))

    def without(self, *columns: str) -> TableSpec:
        """Return a copy without the given columns or their key constraints. Unknown columns are ignored."""
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.name not in columns),
            primary_key=None if self.primary_key in columns else self.primary_key,
            foreign_keys=tuple(
                key for key in self.foreign_keys if key.column not in columns
            ),
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Select this spec's columns from ``df`` by name, in schema order and cast to the declared types."""
        return df.select(
            [col(quoted(field.name)).cast(field.type) for field in self.fields]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so the optimizer can eliminate joins against it."""
        null_cols = [
            lit(None).cast(field.type).alias(field.name) for field in self.fields
        ]
        return spark.range(1).select(null_cols).limit(0)
