"""Column expressions for strings, timestamps, JSON documents and hashes. All run inside the JVM."""
