"""Column expressions that use only built-in Spark functions and work with ANSI mode on or off."""
