"""Domain jobs built from the generic operators: episodes, registry, deaths, questionnaires, linkage, outcomes."""
