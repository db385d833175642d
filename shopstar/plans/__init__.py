"""Jobs: the warehouse build, reports, gold tables, SQL-style analytics and audits."""
