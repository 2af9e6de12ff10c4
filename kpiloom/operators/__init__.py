"""DataFrame-to-DataFrame operators: cleaning, dimension joins, rules, KPIs, reports, profiles."""
