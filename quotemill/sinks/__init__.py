"""Writers for the serving tables, the warehouse, CSV exports and the relational database."""
