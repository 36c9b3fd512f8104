"""Column expressions for text, money, dates and record formats. All of them run inside the JVM."""
