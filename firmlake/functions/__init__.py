"""Column expressions that implement the registry's field-level rules, evaluated in the JVM."""
