"""Where each layer lives: namespace names, storage roots and the lineage label."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from pitwall.session import input_tag, warehouse_root

# Label stamped into every processed row's data_source column unless a caller
# passes another one: the public motor-racing results API the feeds come from.
DEFAULT_SOURCE_LABEL = "The Ergast API"


@dataclass(frozen=True)
class Layers:
    """The three layers of the project.

    ``raw`` only holds external tables over the landed files; ``processed`` and
    ``presentation`` store Parquet tables under their own roots, one folder per table.
    """

    processed_root: str
    presentation_root: str
    raw_db: str = "f1_raw"
    processed_db: str = "f1_processed"
    presentation_db: str = "f1_presentation"
    source_label: str = DEFAULT_SOURCE_LABEL

    @classmethod
    def under(cls, root: str, **kwargs) -> "Layers":
        root = root.rstrip("/")
        return cls(processed_root=f"{root}/processed", presentation_root=f"{root}/presentation", **kwargs)

    @classmethod
    def for_input(cls, spark: SparkSession, source_dir: str, **kwargs) -> "Layers":
        """Layers kept in the session's warehouse, apart for every input folder."""
        tag = input_tag(source_dir)
        names = {f"{layer}_db": f"f1_{layer}_{tag}" for layer in ("raw", "processed", "presentation")}
        return cls.under(f"{warehouse_root(spark).rstrip('/')}/pitwall/{tag}", **(names | kwargs))

    def processed_path(self, table: str) -> str:
        return f"{self.processed_root}/{table.lower()}"

    def presentation_path(self, table: str) -> str:
        return f"{self.presentation_root}/{table.lower()}"

    def processed(self, table: str) -> str:
        return f"{self.processed_db}.{table}"

    def presentation(self, table: str) -> str:
        return f"{self.presentation_db}.{table}"

    def raw(self, table: str) -> str:
        return f"{self.raw_db}.{table}"

    def side_root(self, name: str) -> str:
        """A folder beside the layers for job state such as streaming progress."""
        return f"{self.processed_root.rsplit('/', 1)[0]}/{name}"
