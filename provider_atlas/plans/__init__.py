"""Jobs that populate the warehouse and publish from it: load, rebuild, export and refresh."""
