"""English words of everyday and technical prose, in alphabetical order."""

WORDS = frozenset("""
abandoned abandons abbreviated abbreviating abbreviation abbreviations abi abis able abort aborted about above
abs absent absolute absolutely abstract abstraction accents accept acceptable accepted accepts access accessed
accessible accessor accessors accident accidental accidentally accordingly account accumulated accuracy accurate
accurately acknowledgement acknowledgment acquire acquired across act action actions activated activation
activations active actor actors actually adapt adaptation adapted adapter adapters add added adding addition
additions address addressed addresses adds adequate adjacent adjust adjusted adult advance advanced
advertisement advertising advice affect affected affiliates afraid after afternoon afterwards again against age
agency agent aggregate aggregation aggregations aggressively agnostic ago agree agreed agreement agreements
ahead air airport alert algebra algorithm algorithms alias aliases align aligned alignment aliqua alive all
allocated allocation allocations allow allowed allows alone along alpha alphabet alphabetically alphanumeric
alphas already alright also altered alternate alternation alternative alternatively alternatives altogether
always amazing ambiguity ambiguous amet among amount amt analysis analyze analyzed ancestors anchor anchors
ancient and anger angle animal animation annotated annotation annotations annoying anonymous another answer
answers anthologies any anymore anyone anything anyway anyways anywhere apart apartment api app apparently
appauthor appear appearance appears append appended appending apple applicable application applications applied
applies apply appname appreciated approach appropriate appropriately approximation april arbitrarily arbitrary
arch architecture architectures archive archives archs are area areas arg arglist argparse args argsort argument
arguments argv arise arithmetic arm army around arr arrangement arrangements array arrays arrive arrives arrow
arrows art article artifact artifacts artist ascending ascii ask asked asleep assembled assembler assert
assertion assertions assign assigned assignment assignments assigns assistant associative assumed assumptions
ast astype async asynchronous asynchronously asyncio atom atomic atomically atoms attached attack attacks
attempt attempted attempts attention attr attribute attributes attribution attrs august aunt auth authenticate
authentication author authority authors authorship autocmd autocommand autocommands autocompletion autoconf
autoheader autoindent automatically autumn available average avoid avoided awaited awake aware away awful axes
axis baby back backend backends background backgrounded backgrounds backoff backport backported backslash
backslashes backspace backtick backticks backtracking backup backward backwards bad badly bag bake balance ball
balloon banana band bank bar barf barrier bars base based baseline basename bases bash basic basis basket batch
batches bath battle baz beach bean bear beat beautiful beauty because become bed bedroom been beep beer before
beforehand begin beginners beginning begins behalf behave behavior behaviors behaviour behaviours behind being
believe bell belong belongs below benchmarking beside best beta better between beyond bias bicycle big bigger
bin binaries binary bind binding bindings bins bird birth birthday bit bite bitmap bitmaps bits bitstream bitter
black blame blank blanket blanks blink blinking blob blobs block blocked blocking blocks blockwise blood blow
blue board boards boat bodies body bogus bold boldface bone book bool boolean booleans bools boot border borders
boring born borrow boss both bottle bottom bound boundaries boundary bounds bowl box boxes boy brace braces
bracket brackets brain branch branches brave bread break breakage breakages breakfast breaking breakpoint
breakpoints breaks breath brevity bridge bright bring broadcast broadcasting broadcasts broke broken brother
brown browser browsers browsing brush bucket buckets budget buf buffer buffered buffering buffers bug bugfix
buggy bugs build buildbots builder builders building builds built builtin builtins bundle bundled burn bus
business busy but butter button buttons buy bypassed byte bytearray bytecode byteorder bytes bytestring cache
cached caches caching cake calculated calculation calculations calendar call callable callables callback
callbacks called caller callers calling calls calm camera camp can cancel cancellation cancelled candidate
candidates candle cannot canonical canvas cap capabilities capability capacity capital capitalized captain
caption capture captured capturing car card cards care careful carefully carry case cased cases casing cast
casting castle casts cat catalog catch categorical categoricals categories category caught cause causes caution
cautious caveats ceases ceiling celebrate cell cells center centered century cert certain certainly certificate
certificates certification certs chain chained chaining chair challenge challenges chance change changed changes
changing channel channels chapter char character characters characterwise charge charges chars charset cheap
check checked checker checkers checking checkout checkpoint checkpointing checkpoints checks checksum cheese
chest chicken child children chocolate choice choices choose chosen christmas chunk chunked chunks church cinema
cinematography ciphers circle circumstances city claim claimed claims clang clarified clarity class classes
classification classmethod classmethods classroom clause clauses clean cleaner cleaning cleanly cleanup cleanups
clear cleared clearer clearly clever click clicked clicks client clients climb clip clipboard clipping clock
clone cloned clones cloning close closed closer closes closure closures clothes cloud cloudpickle cluster
clustering clusters clutter coat code codebase codec codecs coded codemod codepage codepath codepaths codepoint
codes coefficients coerce coercion coffee coincidence col cold collapsed collect collected collecting collection
collections collector college collisions colon colons color colored colormap colors colour colours cols column
columns combination combinations combine combined come comes comfort coming comma command commands commas
comment comments commercial commercially commit commits committed common communicate communication communities
community commutative compact company comparable compare compared comparing comparison comparisons compat
compatibility compatible compensation compilation compile compiled compiler compilers compiles compiling
complain complaining complete completed completely completeness completer completers completes completing
completion completions complex complexity compliance compliant complicated component components composite
composition compound comprehension comprehensions comprehensive compress compressed compression compromise
computation computations compute computed computer computers concat concatenated concatenation concept concepts
concern concerned concerns concert concise concurrently cond condition conditional conditionals conditions cone
confidence confident config configs configurable configuration configurations configure configured confirmation
conflict conflicted conflicts confused confusing confusion conn connect connected connecting connection
connections consecutive consent consents consequat consequence consequences conservative consider considerably
consideration considerations considered consistency consistent consistently console consoles consolidated
constant constants constraint constraints construct constructed construction constructor constructors constructs
consume consumed consumer consumers consumption contact contain contained container containers containing
contains content contents context contexts contiguous continuation continuations continue continues continuous
contract contracted contrast contravariant contribute contributions contributors control controls convenience
convenient convention conventions conversion conversions convert converted converter converters convolution cook
cookie cookies cool coordinates copied copies copper copy copyable copying copyright copyrighted copyrights core
corner coroutine coroutines corporation corpus correct corrected correction corrections correctly correctness
correlation correspondence corrupt corrupted corruption cos cost costly costs cotton cough could count counted
counter counterclaim counterpart counterparts counters counting countries country counts couple courage course
courtesy cousin covariance cover coverage covered covers crash crashed crashes crashing crazy cream create
created creates creating creation creations creative credentials crime criteria criterion cross crowd crude cry
cscope ctags ctypes cup cured curious current currently cursor cursors curtain curve custom customer
customizable customization customized cut cycle cycles cyclic cygwin cython daily damage damages dance dancers
danger dangerous dark darwin dash dashes data database databases dataclass dataclasses dataframe dataframes
dataset datasets datatype datatypes date dated dates datetime datetimelike datetimes daughter day days dead
deadline deadlock deal dealing deallocated dear death debug debugged debugger debugging december decide decided
decimal decimals decision decisions declaim declaration declarations declared decode decoded decoder decoders
decoding decompression decorated decorator decorators decreasing dedent deduplicate deep deepcopy deeper deeply
default defaults defect defects define defined defines definitely definition definitions degradation degree
degrees delay delegate delegator delete deleted deleting deletion deletions deliberate delicious delimiter
delimiters deliver delta deltas demand denominator dentist dependencies dependency dependent deprecated
deprecation depth deque derivations derivative derivatives derived descending described description descriptions
descriptor descriptors desert design designee designer desirable desired desk desktop dest destination destroy
destroyed destruction destructor detached detail detailed details detect detected detection detector
determination determined deterministic dev developed developer developers development deviation device devices
devised diagnosed diagonal diagonals diagram dialect dialects dialog dialogs diamond dict dictionaries
dictionary dicts did die died dies diff differ difference differences different differentiation differently
differs difficult diffs diffstat diffusion digest digit digits digraph digraphs dim dimension dimensional
dimensionality dimensions dims dinner dir direct direction directions directive directives directly directories
directory dirs dirty disable disabled disagree disallowed disambiguate disappear disappears disassembly discard
discarded disclaimer disclaimers discouraged discover discoverable discovered discovery discretion discussion
disease dish disjoint disk disks dispatch display displayed displayhook displaying displays dissemination dist
distance distinct distort distortion distribute distributed distributes distribution distributions distributors
distro distros distutils div divide divisible division divisions doc docfix docs docstring docstrings doctest
doctests doctor doctype document documentation documented documents does dog doing dollar domain domains done
door dot dots double doubled doubt down download downloaded downstream downwards dragged dragon draw drawing
drawn draws dream dress drink drive driver drives drop dropped dry dtype dtypes duck dump duplex duplicate
duplicated duplicates duplication duration during dust dynamic dynamically each eagerly eagle ear earlier early
earth easier easily east easy eat echo echoed edge edges edit editable editables edited editing editor editors
education effect effective effectiveness effects efficiency efficient efficiently effort egg eggs eight either
elaborations elapsed electronic element elements elementwise elephant eleven elided eliminated elit ellipses
ellipsis else elsewhere emacs email embed embedded embedding embeddings emit emitted emoji empty emulator enable
enabled encode encoded encoder encoding encodings encountered encrypted encryption end ended endianness ending
endings endmarker endorsement endpoint endpoints ends enemy energy enforceable enforced engine engineer engines
english enhanced enhancements enjoy enough ensemble enter entered entering entire entirely entirety entities
entity entries entry entrypoints enum enums env environ environment environments epoch epsilon equal equality
equals equation equations equivalent equivalently equivalents erased err errno error errorfile errors escape
escaped escapes escaping esp especially established estimate estimates estimator estimators etag etc eval
evaluate evaluated evaluation evaluator even evening event events eventually ever every everybody everyone
everything everywhere evil evolving exact exactly exam examination examine example examples exc exceeded
excellent except exception exceptions exchange exchanged excited exciting exclude excluded exclusive exclusively
excuse exec executable executables execute executed executes executing execution executions executor executors
exemplary exercise exercised exhausted exhaustion exhaustive exist existed existence existing exists exit exited
exiting exits expand expanded expanding expansion expansions expect expectations expected expecting expects
expendable expenses expensive experimental expire expired expires explain explained explanation explanations
explicit explicitly exponent export exported exporting exports exposed expr express expressed expression
expressions extend extended extension extensions external externally extra extract extracted extracting
extraction extras extremely eye face facilities facility fact factor factorization factors factory fail failed
failing fails failure failures fair faith faithfully fake fall fallback fallbacks false family famous fantastic
far farm farmer fashion fast faster fastest fat father fault faults favorite favourite fear feature features
february fee feedback feeds feel fees female fence festival fetch fetched fetches fever few fewer field fields
fight figure figures file filed fileformat filehandle filename filenames fileobj filepath files filesystem
filesystems filetype filetypes fill filled filling fillna film filter filtered filtering filters final
finalization finalized finalizer finally find finder finds fine finger fingerprint finish finished finishes
finite fire fires first fish fit fits fitting five fix fixed fixes fixture fixtures fixups flag flags flaky flat
flattened flavors flexibility flexible flight float floats floor flow flower flows flush flushed fly focus
focusable focused fold folded folder folders folding foldlevel folds folklore folks follow followed following
follows font fonts fontset foo food foot football footer for forbidden force forced foregoing foreground forest
forever forget forgive forgot forgotten fork forking form format formats formatted formatter formatters
formatting formed former forms formula forth forward found four fox foy fraction fractions fragile fragment
fragmentation fragments frame frames framework free freed freedom freely freeze freq frequencies frequency
frequently fresh friday friend friendly friends friendship frighten from front frontend frontends frozen
frozenset fruit full fullname fully fun func function functionality functions funny furniture further fused
fusion future fuzzing fuzzy gain game gamma gap gaps garage garbage garden gate general generality generally
generate generated generates generation generator generators generic generics gentle geography geometry get
getattr getitem getters getting ghost gid gift giraffe girl git gitattributes github gitk gitweb give given glad
glass glibc glob global globally globals glyph goal gobble god goes going gold golden gone good goodbye goodwill
got gracefully grammar grammars grand grandfather grandmother grant granted grants graph grapheme graphs grass
gray great greater green greeting grep grey grid ground group groupby grouper groupers grouping groups grow
grows guarantee guaranteed guarantees guard guess guessing guest guide guidelines guides guitar gvim gzip hack
had hair half halfway hall halved hand handle handled handler handlers handles handling handshake handsome handy
hang hangs happen happened happening happens happiness happy hard harder hardly hardware harm harmless has hash
hashable hashed hashes hashing hashtable hat hatch hate have head header headers heading heads health heap heart
heat heaven heavy height held hell hello help helper helpers helpful helps here heredoc heredocs herein hereof
hereunder hero heuristic heuristics hex hexadecimal hidden hide hierarchy high higher highest highlight
highlighted highlighting hill him hint hints histogram histories history hit hits hobby hold holder holders
holds hole holes holiday home honest honey honored hood hook hooks hope horizontally horse hospital host
hostname hostnames hosts hot hotel hour hours house how however htest huge human hundred hungry hunk hunks hunt
hurry hurt husband hyphens hypothesis ice icon icons idea ideal ideas idempotent ident identical identically
identified identifier identifiers identity idiom idle idlelib ids idx ignore ignored illegal illustration iloc
image images imagine immediately immutable impact impl implement implementation implementations implemented
implicit implicitly implied import importable important importantly importation imported importer importers
imports impossible improved improvement improvements inaccuracies inaccurate incidental include included
includes including inclusion inclusions inclusive incompatibility incompatible incomplete inconsistency
inconsistent incorrect incorrectly increased increases increasing incrementally indefinitely indemnify indemnity
indent indentation indented indenting indents independent independently index indexable indexed indexer indexers
indexes indexing indicated indicator indicators indices indirect indirectly individual individually individuals
ineffective inefficient inexact inf infer inference inferred infinite infinities infinity info information
informative infrastructure infringed infringement inheritance inherited init initialisation initialization
initializations initialized initializer initializers initially injected injection inline inlined inner inplace
input inputs insensitive insert inserted insertion insertions inside inspect inspected inst install installation
installed installing installs instance instances instantiated instantiation instantly instead institute
instruction instructions insufficient int intact integer integers integral integration integrity intended
intensity intent intention intentional interaction interactive interactively interest interesting interface
interfaces interfere internal internally internals internet interpolation interpretation interpreted interpreter
interpreters interrupt interrupted intersection interval intervals into introduced introduction introspect
introspected introspection ints intuitive invalid invalidated invariant inverse inversion inverted invisible
invocation invocations invoked involved ipython irrelevant irrevocable isinstance island isna isolated isolation
issue issued issues italic italicized item items itemsize iterable iterables iterate iterating iteration
iterations iterator iterators its itself jacket january jar javascript jealous jewel job jobs join joined joins
joke journey joy json juice july jump jumplist jumps june jungle jurisdiction justification justified keep
keepdims kept kernel kernels key keybindings keyboard keyboards keymap keymaps keyring keys keyset keyword
keywords kill killed kind king kiss kitchen kite knee knife knob knock know knowledge known knows kurt kwarg
kwargs label labels lady lake lambda lambdas lamp land language languages large larger largest last late latency
later latter laugh law laws lax layer layers layout layouts lazily lazy leader leaf leak leaked leaks learn
least leather leave leaves lecture left leg legacy legal legalese lemon len length lengths less lesson letter
letters level levels lexer lexers lexsorted liability lib libassuan libc libcurl libgcrypt libraries library
license licenses licensors lie life lifecycle lifetime lift light like likely liking limit limitation
limitations limited limits line lineno lines linewise link linker linking links linux lion lip list lista listed
listen listener listeners listening listing lists lit literal literally literals litigation little live lives
lnum load loadable loaded loader loaders loading loads loc local locale locales localhost localized locally
locals located location locations locator lock locked locks log logged logger logging logic logical logically
login logits logs lonely long longer look looking lookup lookups loop looping loops lose loss losses lossless
losslessly lost lot loud love lovely lover low lower lowercase lowercased luck lucky lunch mac machine machinery
machines macro macros made magic magics magnitude mail mailbox main mainloop maintained maintainer maintainers
maintains maintenance make makefile makefiles makes making malformed malfunction man managed management manager
managers mandatory manifest manipulation manner manual manually many map mapped mapping mappings maps march
margin margins mark marked marker markers market marks markup marriage marry mask masked masks master match
matched matcher matchers matches matching material materials math matplotlib matrices matrix matter matters max
maximized maximum maxsize may maybe meal mean meaning meaningful meaningless meanings means meant meantime
measure measured measurement measuring meat mechanism mechanisms media median medicine medium meet melody member
members membership memo memoized memory memoryview mentioned menu menus merchantability merchantable merge
merged merges merging mess message messages messy met metachars metaclass metaclasses metadata metal method
methods metrics microsecond microseconds middle midnight milk million milliseconds min mind mine minimal
minimized minimum minor minute minutes mirror misbehaved miscellany misleading mismatch mismatches
misrepresented miss missed missing mistake mistakes misuse mix mixed mmap mock mocks mode model modeline
modelines models modern modes modification modifications modified modifier modifiers modify modifying modname
module modules moment moments monday money monkey month months moon more morning most mother motion motivations
mountain mouse mouth move moved movement movements moves movie msec msgpack mtime much multidimensional
multiindex multiline multipart multipath multiple multiples multiplication multiplied murder museum music musl
must mutable mutated mutation mutex mutilate mutilation mypy myself mystery naive name named namedtuple
namedtuples namely names namespace namespaces naming nan nanos nanoseconds nans narrow nation natively nature
navigation ncurses ndarray ndarrays near nearest nearly necessarily necessary neck need needed needlessly needs
negated negative negatives negotiable neighbor neighbour neither nervous nest nested nesting net netloc network
never new newer newline newlines news newspaper next nice nicely night nine nobody node nodes noise nomask nonce
none nonempty nonexclusive nonnegative nonsense nonzero normal normalization normalize normalized normally north
nose not notably notation note notebook noted notes nothing notice noticed notices notification notifications
november now null nulls num numba number numbered numbering numbers numeric numerically numexpr numpy nums nurse
nursery obj object objects obligations observability observations observed obsolete obtained obtaining obvious
obviously occasionally occur occurred occurrence occurrences occurs ocean octal october odd off offer office
offset offsets often okay old older omission omitted once one ones onion online only onnx onnxruntime onward
opaque opcodes open opened opener opening opens operand operands operate operation operations operator operators
opinion opposite ops opt optimal optimization optimizations optimize optimized optimizer option optional
optionally options opts orange order ordered ordering ordinal ordinals ordinary organization organizations
orientation origin original orthogonality other others otherwise ours ourselves out outcome outdated outline
output outputs outside over overflow overflowing overflows overhead overlap overlaps overload overloads
overridden override overrides overriding overtly overview overwrite overwriting overwritten own owner owners
ownership pack package packages packaging packed packet packets packfile packfiles packing packs pad padding
page pager pagers pages paint painting pair pairs palace pandas pane panic paper paradise paragraph paragraphs
parallel parallelism param parameter parameters parametrization params paren parens parent parentheses
parenthesis parents park parquet parse parseable parsed parser parsers parses parsing part partial partially
particular particularly parties partition partitioning partitions partnership parts party pass passed passes
passing passphrase password passwords past paste patch patched patches patent patents path pathname pathnames
paths pathspec patient pattern patterns payload peace peer pen pencil pending people pepper percentage
percentile percentiles perf perfect perfectly perform performance performances performant performed perhaps
period periods perl permanently permission permissions permissive permit permitted permutations perpetual
persistence person phase phases phone phonogram photo photography phrase piano picked picklable pickle
pickleable pickled pickler pickles pickling picture pid piece pieces pig pilot pink pinned pip pipe pipeline
pipes pirate pixels place placed placeholder places plain plan plane planet plans plant plastic plate platform
platforms play please pleasure plot plots plotted plotting plugged plugin plugins plumbing plural pocket poem
point pointer pointers pointless points poison police policies policy polite polynomial polynomials pool pooling
pools poor poorly popped popular populated population popup port portability portable porting portion portions
ports pos position positional positions positive positives posix possibilities possibility possible possibly
potato power powerful powers practicable practice practices pragma pray pre preamble precedence precise
precisely precision predicate predicates predictable prediction predictions prefer preferable preference
preferences preferred prefix prefixed prefixes prematurely prepared prepended preprocess prerelease prereleases
prerequisites presence present preserved president press pressed presses pretty previous previously price pride
priest primitive primitives prince princess principle print printable printed printer printing prints prior
priorities priority prison private privileges prize probabilities probability probably problem problematic
problems procedure procedures proceed process processed processes processing processor processors produce
produced producer produces product production products profile profiler profiles profiling profits program
programmatically programmer programming programs progress progresses prohibited proident project projects
promise promote promotion prompt prompts propagate propagated propagation proper properly properties property
proprietary protect protected protection proto protobuf protocol protocols prototype prototypes proud provide
provided provider provides provisional provisions proxies proxy pruned pruning pseudonym pty public publication
publicity publicly publish published publisher pull pulled punctuation punish pupil purple purpose purposes push
pushed pushes pushing put pyarrow pydantic pydoc pygmentize pylab pyparsing pypy pysqlite pytest python pytz
pyversion quadrature qualify quality qualname quantile quantiles quantities quantity quantization quantize
quantized quarter quartiles queen queried queries query question questions queue quick quickfix quickly quiet
quietly quit quote quoted quotes quoting rabbit race races radio rain rainbow raise raised raises raising ran
random randomness range ranges rank ranks rapidly rare rate ratio rationale raw reach reachable reached read
readability readable reader readers reading readline readonly reads ready real reality really reason reasonable
reasons reattached rebase rebased recarray receive received receiver recently recipes recipient recipients
recitations recognize recognized recommendation recommended recompute record recorded recording records recover
recovery recurse recursion recursive recursively recursiveness red redefined redirect redirected redirecting
redirections redirects redistributed redistribution redo redraw redrawing redrawn reduce reduced reducer
reduction reductions redundant reentrant ref refactor refactored refactoring refcount reference referenced
references refers reflog refname refresh refs regardless regenerate regex regexes regexp region regions register
registered registering registers registration registry regression regret regular regularly regulation
regulations reindex reindexing reinstates rejected related relationship relative relax release released releases
relevant reliable reload reloaded remain remainder remaining remains remember remembered remote remotes removal
removals remove removed removing rename renamed renames renaming render renderable renderables rendered renderer
rendering rent repacked repair repeat repeated repeatedly repeats repetition repl replace replaced replacement
replacements replacing replay reply report reported reporting reports repositories repository repr represent
representable representation representations representatives represented represents reproduce reproducibility
reproduction reprs reputation req request requested requests require required requirement requirements requires
resampling rescheduled rescission reserved reset reshape residence resides resize resized reso resolution
resolutions resolve resolved resolvelib resolver resort resource resources resp respect respected respectively
response responses responsibility rest restart restarted restarts restaurant restore restored restrict
restricted restriction restrictions restrictive result results resurrected retain retained retired retried
retries retrieve retrieved retry retrying return returncode returned returning returns reuse reused rev revamped
revealed reverse reversed reverted review revision revisions revocation rewriting rewritten rice rich ride right
rights ring rise risk river road roaming robust rock roll roof room root roots rose rotation rough round rounded
rounding roundoff roundtrip routine routines row rows royal royalties rule ruler rules run runnable runner
running runs runtime sad safe safety said sale salt same sample samples sampling sand sandbox sane sanity
satisfied satisfy saturday save saved saving savings say says scalar scalars scale scales scaling scan scanner
scenario scenarios scheduled scheduler schema schemas scheme schemes school science scope scopes score scores
scraping scratch screen screens screwy script scripts scroll scrollbar scrollbars scrolled scrolling sculpture
sdist sea search searchable searched searches searching season seat second seconds section sections secure
security sed see seed seek seekable seem seen segfault segfaulted segfaults segment segments select selected
selection selections selector self sell selling sells sem semantics semaphore semaphores semicolon semicolons
send sender sending sense sensible sensibly sensitive sent sentence sentences sentinel sep separate separated
separately separation separator separators september seq sequence sequences sequentially serialization serialize
serialized serializer series serious server servers service services servicing session sessions set setattr sets
setter setting settings setup setups setuptools seven several shadow shake shall shallow shallowly shame shape
shapes share shared shares sharing shark sharp shebang sheep sheet sheets shell shells shift shifted shine ship
shirt shock shoe shop short shortcut shortcuts shortened shorter shot should shoulder shout show shower shown
shows shrink shrinking shrunk shuffle shutdown sick side sides sign signal signals signature signatures signed
significant signing signs silence silenced silent silently silly silver similar similarly simple simpler
simplicity simplification simplified simply simultaneously sin since sing singer singers single singleton
singular sink sister sit site sites situation situations six size sizes sizing skeleton skin skip skipna skipped
skipping sky slash slashes sleep slice sliced slices slicing slot slots slow slowdown slower slowly small
smaller smart smell smile smoke snake snippet snippets snow soap soccer society socket sockets soft software
soldier solution solutions some somebody someday somehow someone something sometimes somewhere son song soon
sorry sort sortable sorted sorting soul sound sounds soup source sourced sources south space spaces spacing spam
span spans sparse spawn spawned speak speaking spec special specially specific specifically specification
specifications specified specifier specifiers specify specs speed speedup spelling spider spinner spirit split
splits splitter splitting sponsored spoon sport spot spring square squeeze squelched stability stable stack
stacked stacklevel stage stages stairs stale stand standard standardized standards star stars start started
starting starts startup stash stat state stated stateless statement statements states static statically
staticmethod staticmethods station statistic statistics stats status stay stderr stdin stdlib stdout steal steel
step steps stepwise steward still stomach stone stop stoppage stopped stopping stops storage store stored stores
storm story straightforward strange stranger strategies strategy stream streaming streams street strength strict
stricter strictly stride strides string strings strip stripped stripping strong struct structure structured
structures stubs stuck student studied study stuff stupid style styleguide styles stylesheets styling sub
subarrays subclass subclassable subclassed subclasses subclassing subcommand subcommands subdirectories
subdirectory subgraph subgraphs subject sublicensable sublicense sublist submatches submenu submitted submodule
submodules subnormal subpart subplot subplots subprocess subprocesses subscribe subscript subsequences
subsequently subset subshell substitute substituted substitution substitutions substring substrings subsystem
subtest subtracted subtraction subtree subtype subtyping succeed succeeded succeeds success successful
successfully successor successors such suddenly suffice suffices sufficient suffix suffixed suffixes sugar
suggest suggested suggestion suggestions suggests suit suite suites sum summary summation summed summer sun
sunday sunshine super superclass superproject supplied suppliers support supported supports suppose supposed
suppressed sure surprise surprises surprising surrendered surrogates survive swap swapfile swapped sweet swim
switch switches sword symbol symbols symlink symlinks symmetric sync synchronization syncing synonym syntax
syntaxes sys sysconfig system systems tab table tables tabline tabpage tabs tabstop tag tagged tags tail take
taken takes talk tall tar tarball tarballs target targets task taskbar tasks taste taxi tea teach teacher team
tear teardown technique telephone television tell tempfile template templates temple temporarily temporary ten
tennis tensor tensors term termcap terminal terminals terminate terminated terminates termination terminator
terms terrible test testcase tested testing tests text texts texture than thank that the theatre them theme
themes themselves then theory there thereafter therefore therein thereof thereto these they thick thickness thin
thing things think third thirsty this those though thought thousand thousands thread threading threads
threadsafe three threshold thresholds through throw thrown thumb thunder thursday thus ticket tickets tie ties
tiger tight tighter tilde time timed timedelta timedeltas timeout timeouts timer timers times timestamp
timestamps timezone timezones timing tiny tip tips tired title titles tkinter tmpdir today together toggle token
tokenize tokenizer tokens tokentype toks tolerance tolerances tomorrow tongue tonight too tool toolbar toolkit
tools tooltip tooltips tooth top topic topics toplevel topline topography tort total totality totally touch
touched tourist towel tower town toy trace traceback tracebacks traces tracing track tracked tracker tracking
trademark trademarks tradename traffic trailers train training trait traits transaction transfer transferable
transform transformation transformations transformed transformer transformers transforms transition transitions
translated translation translations translators transmission transmitted transparent transport transports
transpose transposed travel traversal traversed treasure treated treaties treatment treaty tree trees trick
tricks tricky tried trigger triggered triggers trip triplet trivial trouble true truncate truncated truncating
truncation trust trusted truth truthy try trying tty ttype tuesday tuning tunnel tuple tuples turn tutor
tutorial twelve twenty twice two type typeahead typecast typed typefaces types typeshed typevars typically
typing typo typofixes typos tzinfo ufunc ufuncs ugly uid uint umask unaffected unaltered unavailable unbound
unbounded unchanged uncle unclear unconditional unconditionally undef undefined under underflow underline
underlined underlining underscore underscores understand understandings understood undetermined undo
undocumented undone unenforceable unequal unexpected unexpectedly unfortunate unfortunately unhappy unhashable
unicode uniform uninstall unintentionally unintuitive union unions unique uniques unit units unittest unittests
university unix unknown unless unlikely unlimited unlisted unloaded unmaintained unmodified unnamed
unnecessarily unnecessary unnoticed unordered unpack unpacked unpacking unpickled unpickler unpickling
unpredictable unquote unreachable unreliable unsafe unset unsigned unspecified unstable unstack unsuccessful
unsupported untouched untracked unusable unused unusual unwrapped update updated updates updating upfront
upgrade upgraded upload uploaded uploads upon uppercase upstairs upstream upwards url urllib urlparse urls
usable usage usages use used useful usefulness useless user username users uses using usual usually utilities
utility utilizing vacation val valgrind valid validate validated validation validator validators validity valley
value values var varargs variable variables variance variant variants variations varies vars vary vector vectors
vegetable vendor veniam venv verb verbal verbatim verbose verbosity verification verified verify versa version
versions vertical vertically very via victory video view viewer views village vim viminfo vimrc violated
violation violin virtualenv virtualenvs visibility visible visit visited visitor visitors visually vocabulary
voice void wait waiting waived waives wake wakeups walk wall want wanted wants war warm warn warning warnings
warranties warranty was wash wasteful watch water wave way ways weak weakref wear weather web website wedding
wednesday week weekday weekend weight weighting weights weird welcome well were west wet what whatever
whatsoever wheel wheels when whence where which while whisper white whitespace whitespaces whole why wide widget
widgets width widths wife wiki wild wildcard wildcards will win wind window windows wine wing winner wins winter
wire wise wish with withdrawn within without wolf woman women wonder wonderful wood word words work workaround
worked worker workers workflow working works worktree worktrees world worldwide worry worse worst worthwhile
would wrap wrapped wrapper wrappers wrapping wraps writable write writeable writer writers writes writing
written wrong wrote xfail xterm yank yanked ydeg year years yellow yes yesterday yet yield yielded you young
your yourself zebra zero zeroes zeros zip zipfile zlib zone zoneinfo zones
""".split())
