"""Map file names to registry entities."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, substring_index, when

from firmlake.schemas import ENTITIES, Entity


def file_name(path: Column) -> Column:
    """Return the basename of a path."""
    return substring_index(path, "/", -1)


def matches_entity_file(entity: Entity, path: Column) -> Column:
    """Check whether the path's basename fully matches the entity's pattern (case-sensitive)."""
    return file_name(path).like(entity.file_pattern.replace("*", "%"))


def entity_of(path: Column) -> Column:
    """Return the name of the first entity whose pattern matches, or null if none does."""
    return coalesce(
        *(when(matches_entity_file(entity, path), entity.name) for entity in ENTITIES)
    )
