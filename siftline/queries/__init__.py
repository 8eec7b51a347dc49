"""Every job and report as a function of ``(spark, tables)``, where ``tables`` is a directory of Parquet tables.

The tables are ``access_log``, ``shop_events``, ``raw_orders``, ``category_info``, ``order_files``,
``user_pages``, ``product_calls``, ``subscribers`` and ``new_subscribers``. Jobs that read files or a
stream receive the table's rows in that form and write to a scratch directory that exists for the lifetime
of the application. To persist the outputs, call the job in ``siftline.plans`` or ``siftline.streaming``.

The ``..._sql`` modules contain equivalent DuckDB SQL, which the tests use as a reference for each query.
"""
