"""fulgur: Spark jobs for timestamped, geolocated streams of storm-detector strikes.

The package reads strike events from a topic (Kafka, or a folder of Parquet
files with the Kafka source columns), stores them, counts ground strikes in
tumbling event-time windows with a watermark, late corrections and an
allowed lateness, answers reads over the stored tables, and publishes
tables back to a topic.  Every job is a DataFrame plan; nothing is
collected to the driver.

Layout:
    schemas      declared schemas of topic records, events and counts
    session      session defaults and the shared scratch folder
    functions/   column expressions: keys, JSON events, windows, geodesy
    sources/     readers and writers of topics and stored tables
    operators/   DataFrame -> DataFrame building blocks
    streaming/   Structured Streaming versions of the ingest and panes
    plans/       end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
