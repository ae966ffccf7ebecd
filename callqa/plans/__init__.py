"""Jobs over a folder of tables: each ``job(spark, root)`` reads the tables it needs
from ``root`` (as ``<name>.parquet``) and runs the operators; writing jobs put their
output under the session's shared checkpoint folder unless given a target."""
