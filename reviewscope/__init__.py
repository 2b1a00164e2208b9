"""Review-feedback analytics on Spark: cleaned review base, KPIs, keywords,
sentiment, themes, retrieval and dashboard aggregates as DataFrame plans."""
