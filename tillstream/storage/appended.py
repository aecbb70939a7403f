"""Append-only tables with merge-on-read semantics and incremental compaction of small writes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstream.storage.files import FileSystem
from tillstream.storage.layout import Layout, Partition
from tillstream.storage.store import Draft, Release, Store

MAX_UNCOMPACTED_WRITES = 16


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table in which later rows may duplicate or supersede earlier ones.

    Attributes:
        resolve: Merges the rows from any set of writes, dropping obsolete ones. Applying it to a
            subset of the writes first must not change the final result.
    """

    name: str
    layout: Layout
    resolve: Callable[[DataFrame], DataFrame] = lambda df: df

    def append(self, draft: Draft, df: DataFrame) -> None:
        """Append resolved rows and compact small writes in partitions over `MAX_UNCOMPACTED_WRITES`.

        Compaction is size-tiered: a write is only merged with others of a similar total size. This
        keeps the folder count low and write amplification logarithmic in the table's size.
        """
        draft.append(self.name, df, self.layout.in_place)
        groups_over_limit = [
            group
            for group in self._writes(draft).values()
            if len(group) > MAX_UNCOMPACTED_WRITES
        ]
        self._fold(
            draft,
            [
                folder
                for group in groups_over_limit
                for folder in _select_folders_to_compact(draft.store.files, group)
            ],
        )

    def read(self, release: Release) -> DataFrame:
        """Read the table, applying `resolve` unless it is fully compacted."""
        folder_groups = self._writes(release).values()
        df = release.read_folders(
            self.name, [folder for group in folder_groups for folder in group]
        )
        return (
            self.resolve(df) if any(len(group) > 1 for group in folder_groups) else df
        )

    def compact(self, store: Store) -> set[Partition]:
        """Compact every partition with multiple writes and return those partitions.

        Readers see the old files until the new ones are complete.
        """
        draft = store.draft()
        fragmented_partitions = {
            partition: group
            for partition, group in self._writes(draft).items()
            if len(group) > 1
        }
        self._fold(
            draft,
            [folder for group in fragmented_partitions.values() for folder in group],
        )
        draft.put(self.name, draft.table(self.name))
        draft.publish()
        return set(fragmented_partitions)

    def _writes(self, release: Release) -> dict[Partition, list[str]]:
        folders_by_partition = defaultdict(list)
        for folder, partition in release.table(self.name).folders.items():
            folders_by_partition[partition].append(folder)
        return folders_by_partition

    def _fold(self, draft: Draft, folders: Sequence[str]) -> None:
        if folders:
            resolved_df = self.resolve(draft.read_folders(self.name, folders))
            draft.append(self.name, resolved_df, self.layout)
            draft.drop_folders(self.name, folders)


def _select_folders_to_compact(fs: FileSystem, folders: Sequence[str]) -> list[str]:
    """Select the smallest half of the folders, plus each next one no larger than the total so far."""
    selected, total_size = [], 0
    for size, folder in sorted((fs.size(folder), folder) for folder in folders):
        if 2 * len(selected) >= len(folders) and size > total_size:
            break
        selected.append(folder)
        total_size += size
    return selected
