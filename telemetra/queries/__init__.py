"""Ready-made entry points: each function takes ``(spark, root)``.

``root`` is a folder holding the raw feeds as Parquet tables named after the
feed (``webhook_deliveries.parquet``, ``audit_objects.parquet``, ...). Every
function reads the feeds it needs, refines them and returns a lazy
DataFrame; nothing is collected to the driver.
"""
