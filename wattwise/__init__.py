"""wattwise: Spark jobs for household smart-meter data.

Landed meter, weather, device, grid and tariff files are loaded into bronze tables with
lineage and an audit log, cleaned into silver tables, and published as gold dimensions,
a wide fact table, period summaries, dashboards and KPIs. Data-quality checks, upserts,
change history, snapshot reads and file compaction are Spark jobs too.
"""

__version__ = "0.1.0"
