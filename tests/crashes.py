"""Fault injection for crash recovery tests."""

from staffloom.sources.database import Database


class CrashingDatabase(Database):
    """Raises after the first write to the given table, before the job can record its progress."""

    def __init__(self, database, table):
        super().__init__(database.spark, database.root)
        self.fatal = table.name

    def append(self, table, *args):
        super().append(table, *args)
        self._crash_after(table)

    def upsert(self, table, *args):
        super().upsert(table, *args)
        self._crash_after(table)

    def _crash_after(self, table):
        if table.name == self.fatal:
            raise OSError("crashed")
