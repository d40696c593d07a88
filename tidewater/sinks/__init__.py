"""Writers: CSV by key or by source file, dated snapshots, document collections."""
