"""citypulse: Spark jobs that turn crawled event listings into popularity reports.

The package follows the three stages of an event-listing pipeline:

* crawl   -- audit fetched listing pages, cut the event list out of each page,
             decide where a list ends and archive the kept fragments;
* extract -- split archived fragments into entries, pull typed event records
             out of them, resolve each venue to a city district and each file
             to an event type;
* analyse -- deduplicate repeated sightings of an event and report popularity
             by type, district, year and season, down to wide-column cells.

Everything is a DataFrame-to-DataFrame function (``operators``) or a job that
reads tables from a directory (``plans``).  Nothing collects data to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
