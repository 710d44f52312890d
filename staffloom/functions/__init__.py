"""Native column expressions (no Python UDFs) for text, phone numbers and LDAP attributes."""

from pyspark.sql import Column

ColumnOrName = Column | str
