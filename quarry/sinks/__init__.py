"""Writers: named page files, per-page Avro files, day publishing and keyed Parquet tables."""
