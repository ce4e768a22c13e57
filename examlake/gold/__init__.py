"""Jobs that publish reports as gold tables for dashboards."""
